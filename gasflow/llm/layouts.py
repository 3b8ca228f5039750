"""Generated web pages of many layouts, to learn where main texts stand.

All words and pages are invented. Each piece of main text begins with a mark.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MARK = "\ue000"
SYLLABLES = "an be cor da el fi gra ho in ka lum mer no ost pra qui re sol ti ur ven".split()
PARTS = {
    "menu": ("<nav{}>", "<ul class=menu{}>", "<div class=navbar{}>", "<div id=nav{}>", "<div class=breadcrumbs{}>"),
    "header": ("<header{}>", "<div id=header{}>", "<div class=masthead{}>"),
    "footer": ("<footer{}>", "<div class=footer{}>", "<div id=site-footer{}>"),
    "side": ("<aside{}>", "<div class=sidebar{}>", "<div class='widget related'{}>", "<section class=sidebar{}>"),
    "advert": ("<div class=ad{}>", "<div class=advert{}>", "<div class='ad sponsored'{}>", "<div id=promo{}>", "<section class=ads{}>"),
    "notice": ("<div class=cookie-notice{}>", "<div class=notice{}>", "<div role=alert{}>", "<div id=consent{}>"),
    "form": ("<form{}>", "<form class=newsletter{}>", "<div class=subscribe{}>"),
    "comment": ("<div id=comments{}>", "<section class=comments{}>", "<div class=comment-list{}>", "<ol class=comments{}>"),
    "share": ("<div class=share{}>", "<div class=social-links{}>"),
}
ARTICLES = ("<article>", "<article>", "<main>", "<div class=content>", "<div id=main>", "<div class=post-body>", "<section class=entry>", "<div>")


class Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def words(self, low: int, high: int) -> str:
        pick = self.random
        return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(low, high)))

    def prose(self, sentences: int, mark: str = "") -> str:
        text = " ".join(self.words(1, 18).capitalize() + "." for _ in range(self.random.randint(1, sentences)))
        if self.chance(0.2):
            text += f" <a href=/x>{self.words(1, 3)}</a> {self.words(1, 5)}."
        return mark + text

    def wrap(self, opening: str, content: str) -> str:
        return f"{opening}{content}</{opening[1:].split()[0].split('>')[0]}>"

    def furniture(self, kind: str) -> str:
        opening = self.random.choice(PARTS[kind]).format(self.random.choice(("", " data-x=1")))
        links = "".join(f"<li><a href=/x>{self.words(1, 3)}</a></li>" for _ in range(self.random.randint(2, 9)))
        fields = f"<label>{self.words(1, 3)}</label><input name=a><button>{self.words(1, 2)}</button>"
        plain = self.prose(3) if self.chance(0.5) else f"<p>{self.prose(3)}</p>"
        remarks = "".join(self.wrap("<div class=comment>", f"<p>{self.prose(4)}</p>") if self.chance(0.5) else f"<p>{self.prose(4)}</p>" for _ in range(self.random.randint(1, 5)))
        content = {
            "menu": links if "ul" in opening else f"<ul>{links}</ul>",
            "header": f"<div>{self.words(1, 4)}</div>" + (f"<ul>{links}</ul>" if self.chance(0.5) else ""),
            "footer": f"&copy; {self.words(1, 6)} &middot; {self.prose(2)}" if self.chance(0.6) else f"<p>{self.prose(2)}</p><ul>{links}</ul>",
            "side": f"<h3>{self.words(1, 4)}</h3>" + (f"<ul>{links}</ul>" if self.chance(0.5) else plain),
            "form": fields if self.chance(0.5) else f"<p>{self.words(2, 9)}</p>{fields}",
            "comment": f"<h3>{self.words(1, 3)}</h3>{remarks}",
            "share": f"<a href=/x>{self.words(1, 2)}</a> <a href=/y>{self.words(1, 2)}</a>",
        }.get(kind, plain)
        return self.wrap(opening, content)

    def article(self) -> str:
        parts = [f"<h1>{MARK}{self.words(1, 10)}</h1>"] if self.chance(0.9) else []
        for _ in range(self.random.randint(1, 14)):
            kind = self.random.random()
            if kind < 0.72:
                parts.append(f"<p>{self.prose(8, MARK)}</p>")
            elif kind < 0.78:
                parts.append(f"<p><b>{self.prose(2, MARK)}<br>")
            elif kind < 0.84:
                parts.append(f"<h2>{MARK}{self.words(1, 7)}</h2>")
            elif kind < 0.88:
                parts.append("<ul>" + "".join(f"<li>{MARK}{self.words(2, 14)}</li>" for _ in range(self.random.randint(2, 6))) + "</ul>")
            elif kind < 0.91:
                parts.append(f"<blockquote>{self.prose(3, MARK)}</blockquote>")
            elif kind < 0.93:
                cells = "".join(f"<tr><td>{MARK}{self.words(1, 3)}</td><td>{MARK}{self.words(1, 3)}</td></tr>" for _ in range(3))
                parts.append(f"<table>{cells}</table>")
            elif kind < 0.95:
                parts.append(f"<div>{self.prose(5, MARK)}</div>")
            else:
                parts.append(self.furniture(self.random.choice(("advert", "share", "form", "side", "notice"))))
        return self.wrap(self.random.choice(ARTICLES), "".join(parts))

    def page(self) -> str:
        some = lambda *kinds: "".join(self.furniture(kind) for kind in kinds if self.chance(0.5))
        middle = some("side", "advert") + self.article() + some("comment", "side", "share")
        if self.chance(0.4):
            middle = self.wrap(self.random.choice(("<div>", "<div class=page>", "<div id=wrapper>", "<main>")), middle)
        body = some("notice", "header", "menu", "advert") + middle + some("form", "advert", "notice", "footer", "footer")
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 6)}</title></head><body>{body}</body></html>" if self.chance(0.8) else body


def labelled_pages(n: int) -> Iterator[tuple[str, str]]:
    """``n`` pages, always the same, and the mark of their main texts."""
    for seed in range(n):
        yield Writer(seed).page(), MARK
