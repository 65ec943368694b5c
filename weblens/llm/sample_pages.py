"""Generated web pages of many layouts whose main text is marked."""

import random
from collections.abc import Iterator

#: Stands in every text that belongs to the main text of a generated page.
MAIN_TEXT = "⁂"


class PageWriter:
    """Writes one random page."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def words(self, low: int, high: int) -> str:
        count = self.random.randint(low, high)
        return " ".join("".join(self.random.choices("aeinorst", k=self.random.randint(1, 9))) for _ in range(count))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(3, 18).capitalize() + self.random.choice([".", ".", ",", ""]) for _ in range(self.random.randint(low, high)))

    def element(self, tags: str, names: str, inner: str) -> str:
        """A fitting tag, or a plain one with a telling name; sometimes both."""
        tag = self.random.choice(tags.split())
        named = tag in ("div", "section", "ul") or self.chance(0.4)
        name = self.random.choice(names.split())
        if self.chance(0.3):
            name += self.random.choice([" wide", "-box", "-1", " clearfix", "_wrap"])
        label = f' {self.random.choice(["class", "class", "id"])}="{name}"' if named else ""
        return f"<{tag}{label}>{inner}</{tag}>"

    def link(self, low: int = 1, high: int = 4) -> str:
        return f'<a href="/x">{self.words(low, high)}</a>'

    def links(self, low: int, high: int) -> str:
        items = [self.link() for _ in range(self.random.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.chance(0.7) else " | ".join(items)

    def menu(self) -> str:
        return self.element("nav nav div ul", "nav menu navbar breadcrumb navigation", self.links(2, 12))

    def header(self) -> str:
        inner = self.random.choice([f"<h1>{self.words(1, 4)}</h1>", f"<p>{self.words(2, 8)}</p>", self.link()]) + (self.menu() if self.chance(0.5) else "")
        return self.element("header header div", "header masthead topbar branding", inner)

    def footer(self) -> str:
        inner = f"&copy; {self.words(1, 4)} &middot; {self.sentences(1, 3)}" + (self.links(1, 6) if self.chance(0.5) else "")
        return self.element("footer footer div", "footer copyright legal", f"<p>{inner}</p>" if self.chance(0.4) else inner)

    def sidebar(self) -> str:
        inner = f"<h3>{self.words(1, 3)}</h3>" + (self.links(2, 8) if self.chance(0.6) else f"<p>{self.sentences(1, 5)}</p>")
        return self.element("aside aside div", "sidebar related widget popular recommended", inner)

    def advert(self) -> str:
        inner = self.sentences(1, 4)
        return self.element("div div aside", "ad ads advert sponsored promo", f"<p>{inner}</p>" if self.chance(0.4) else inner)

    def notice(self) -> str:
        return self.element("div div section", "cookie notice consent alert popup", f"<p>{self.sentences(1, 3)}</p><button>{self.words(1, 2)}</button>")

    def form(self) -> str:
        inner = f"<label>{self.words(1, 4)}</label><input type=text><button>ok</button>"
        return f"<form>{inner}</form>" if self.chance(0.5) else self.element("div", "newsletter search subscribe login", f"<p>{self.sentences(1, 2)}</p><form>{inner}</form>")

    def comments(self) -> str:
        each = [f"<{t}><b>{self.words(1, 2)}</b><p>{self.sentences(1, 6)}</p></{t}>" for t in self.random.choices(["div", "article", "li"], k=self.random.randint(1, 6))]
        return self.element("section div div ul", "comments comment discussion replies", f"<h3>{self.words(1, 2)}</h3>" * self.chance(0.5) + "".join(each))

    def main(self) -> str:
        title = f"<h1>{MAIN_TEXT}{self.words(1, 12)}</h1>"
        parts = [f"<header>{title}</header>" if self.chance(0.15) else title] * self.chance(0.9)
        for _ in range(self.random.choice([1, 1, 2, 3, 5, 8, 14])):
            text = MAIN_TEXT + (self.sentences(1, 9) if self.chance(0.8) else self.words(1, 5))
            kind = self.random.random()
            if kind < 0.72:
                parts.append(f"<p>{text}</p>")
            elif kind < 0.8:
                parts.append(f"<p><b>{text}<br>")
            elif kind < 0.86:
                parts.append(f"<h2>{MAIN_TEXT}{self.words(1, 8)}</h2>")
            elif kind < 0.91:
                parts.append("<ul>" + "".join(f"<li>{MAIN_TEXT}{self.words(2, 14)}</li>" for _ in range(self.random.randint(1, 5))) + "</ul>")
            elif kind < 0.94:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.97:
                parts.append(f"<div>{text}</div>")
            else:
                parts.append("<table>" + "".join(f"<tr><td>{MAIN_TEXT}{self.words(1, 3)}</td><td>{MAIN_TEXT}{self.words(1, 3)}</td></tr>" for _ in range(3)) + "</table>")
            if self.chance(0.06):
                parts.append(self.random.choice([self.advert, self.sidebar, self.form])())
        return self.element("article article main div section", "article content post entry story text", "".join(parts))

    def page(self) -> str:
        top = [make() for make in (self.notice, self.header, self.menu, self.advert, self.form) if self.chance(0.45)]
        end = [make() for make in (self.comments, self.sidebar, self.advert, self.form, self.notice) if self.chance(0.35)]
        self.random.shuffle(top)
        self.random.shuffle(end)
        inner = "".join([*top, self.main(), *end])
        if self.chance(0.4):
            inner = f'<div class="{self.random.choice(["wrapper", "page", "container", "layout"])}">{inner}</div>'
        body = inner + (self.footer() if self.chance(0.8) else "")
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 8)}</title></head><body>{body}</body></html>"


def sample_pages(count: int) -> Iterator[str]:
    """So many generated pages, always the same ones."""
    return (PageWriter(seed).page() for seed in range(count))
