"""Labelled page layouts for training the main-text classifier.

Pages are put together at random from the parts that sites are made of, in
plain and in semantic markup, with telling and with meaningless attribute
names. The attribute ``data-main`` says for each part whether it is main text.
"""

from __future__ import annotations

from random import Random

LABEL = "data-main"
SYLLABLES = "an be con der el for gra hin is ja kel lo men nor os par qui re sta ti un ver wen xi yo zu".split()
# For each part: element names and attribute names that sites use for it.
PARTS = {
    "menu": (["nav", "div", "ul", "header"], ["nav", "main-menu", "navbar", "breadcrumbs", "top-navigation"]),
    "header": (["header", "div"], ["header", "masthead", "site-header", "branding"]),
    "footer": (["footer", "div", "section"], ["footer", "site-footer", "copyright", "contentinfo"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "side-rail", "widget-area"]),
    "notice": (["div", "section", "aside", "p"], ["cookie-notice", "consent", "alert", "popup", "notice"]),
    "advert": (["div", "aside", "section", "p"], ["ad", "ads", "advert", "sponsored", "promo-box"]),
    "form": (["form"], ["newsletter", "search-form", "login", "subscribe"]),
    "comments": (["section", "div", "ol", "ul"], ["comments", "comment-list", "disqus", "discussion"]),
    "related": (["div", "section", "aside", "ul"], ["related-posts", "share", "social", "recommended"]),
}
ARTICLE = (["article", "main", "div", "section"], ["content", "article-body", "post", "entry-content", "story", "main"])


class Layout:
    def __init__(self, rng: Random) -> None:
        self.rng = rng
        self.telling = rng.random() < 0.75  # whether attribute names say what a part is for
        self.semantic = rng.random() < 0.75
        self.bare = rng.random() < 0.5  # semantic elements then have no attributes

    def words(self, low: int, high: int) -> str:
        out, rng = [], self.rng
        for _ in range(rng.randint(low, high)):
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            out.append(word + rng.choices(["", ",", "."], [12, 1, 1])[0])
        return " ".join(out).capitalize() + rng.choice([".", ".", "", "!"])

    def element(self, names: list[str], purposes: list[str], inner: str, main: bool | None = None) -> str:
        rng = self.rng
        name = rng.choice(names) if self.semantic else "div"
        if self.telling and rng.random() < 0.85:
            attribute = f' {rng.choice(["class", "id"])}="{rng.choice(purposes)}"'
        else:
            attribute = rng.choice(["", f' class="c{rng.randint(1, 99)}"'])
        if self.semantic and name not in ("div", "section", "p", "ul", "ol") and self.bare:
            attribute = ""
        label = "" if main is None else f' {LABEL}="{int(main)}"'
        return f"<{name}{attribute}{label}>{inner}</{name}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(self.rng.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.rng.random() < 0.7 else " | ".join(items)

    def part(self, kind: str) -> str:
        rng, inner = self.rng, ""
        if kind in ("menu", "related"):
            inner = rng.choice(["", f"<h3>{self.words(1, 3)}</h3>"]) * (kind == "related") + self.links(3, 12)
        elif kind == "header":
            inner = f'<a href="/">{self.words(1, 3)}</a>' + rng.choice(["", f"<p>{self.words(2, 8)}</p>", self.links(2, 6)])
        elif kind == "footer":
            inner = "&copy; " + self.words(3, 25) + rng.choice(["", self.links(2, 8), f"<p>{self.words(3, 20)}</p>"])
        elif kind == "sidebar":
            inner = "".join(f"<h3>{self.words(1, 4)}</h3>" + rng.choice([self.links(2, 8), f"<p>{self.words(5, 30)}</p>"]) for _ in range(rng.randint(1, 4)))
        elif kind in ("notice", "advert"):
            inner = rng.choice([self.words(4, 40), f"{self.words(3, 20)} <a href='#'>{self.words(1, 3)}</a>"])
        elif kind == "form":
            inner = f"<label>{self.words(1, 5)}</label><input name=q><p>{self.words(2, 12)}</p><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<div class="{rng.choice(["comment", "c7", "reply"])}"><b>{self.words(1, 2)}</b> <p>{self.words(3, 60)}</p></div>' for _ in range(rng.randint(1, 8))
            )
        names, purposes = PARTS[kind]
        return self.element(names, purposes, inner, main=False)

    def article(self) -> str:
        rng = self.rng
        blocks = [f"<h1>{self.words(2, 12)}</h1>"] if rng.random() < 0.85 else []
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 15, 30])):
            kind = rng.random()
            if kind < 0.72:
                blocks.append(f"<p>{self.words(1, rng.choice([8, 30, 120]))}" + rng.choice(["</p>", "</p>", ""]))
            elif kind < 0.8:
                blocks.append(f"<p><b>{self.words(3, 40)}<br>")
            elif kind < 0.86:
                blocks.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.92:
                blocks.append("<ul>" + "".join(f"<li>{self.words(2, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.95:
                blocks.append(f"<blockquote>{self.words(5, 40)}</blockquote>")
            elif kind < 0.97:
                blocks.append("<table>" + "".join(f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 6)}</td></tr>" for _ in range(3)) + "</table>")
            else:
                blocks.append(self.part(rng.choice(["advert", "related", "form"])))
        if not blocks:
            blocks = [f"<p>{self.words(1, 30)}</p>"]
        if rng.random() < 0.1:
            blocks.append(self.part("comments"))
        return self.element(*ARTICLE, "".join(blocks), main=True)

    def page(self) -> str:
        rng = self.rng
        if rng.random() < 0.08:  # a bare text
            inner = rng.choice([self.words(1, 60), "".join(f"<p>{self.words(1, 40)}</p>" for _ in range(rng.randint(1, 5)))])
            return f'<div {LABEL}="1">{inner}</div>' if rng.random() < 0.3 else f'<html><body {LABEL}="1">{inner}</body></html>'
        before = [self.part(k) for k in ("header", "menu", "notice", "advert", "sidebar", "form") if rng.random() < 0.5]
        after = [self.part(k) for k in ("related", "comments", "advert", "sidebar", "form", "notice") if rng.random() < 0.3]
        after += [self.part("footer")] * (rng.random() < 0.85)
        middle = self.article()
        if rng.random() < 0.4:
            cut = rng.randint(0, len(before))
            middle = f"<div class='{rng.choice(['wrapper', 'container', 'row', 'page'])}'>" + "".join(before[cut:]) + middle + "</div>"
            before = before[:cut]
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{''.join(before)}{middle}{''.join(after)}</body></html>"


def layouts(pages: int, seed: int) -> list[str]:
    """``pages`` labelled pages; the same ones for the same seed."""
    rng = Random(seed)
    return [Layout(rng).page() for _ in range(pages)]
