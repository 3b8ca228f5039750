"""Row operators of the L0 and L1 products: DataFrame in, DataFrame out."""
