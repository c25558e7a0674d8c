"""Training examples for the block classifier, generated without manual annotation.

Real pages are weakly labelled wherever their markup is explicit. Their text also fills random
synthetic layouts, ranging from fully semantic HTML to generic tags without class names, so that the
network learns not to rely on such markup.
"""

import html
import random
from collections.abc import Sequence
from typing import NamedTuple

from vitalframe.llm.html_blocks import Page, parse_page

MAIN, OTHER, UNKNOWN = 1, 0, -1

# Maps each page region to its semantic tag and its common class, id or role names.
REGIONS = {
    "article": (
        "article",
        "article content entry entry-content main post post-body story text",
    ),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs main-menu menu nav navbar navigation pagination",
    ),
    "header": ("header", "banner header masthead site-header topbar"),
    "footer": ("footer", "colophon contentinfo copyright footer legal site-footer"),
    "sidebar": (
        "aside",
        "complementary rail related related-posts side sidebar widget",
    ),
    "notice": ("dialog", "alert consent cookie cookies gdpr hidden modal notice popup"),
    "advert": (
        "aside",
        "ad ads advert advertisement promo share social sponsor sponsored",
    ),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": (
        "aside",
        "comment comment-list comments discussion replies reply responses",
    ),
}

# Generic class names that carry no signal about an element's content.
NEUTRAL_NAMES = (
    "box col container content inner main page row section text wrap wrapper".split()
)

_ASIDE_NAMES = [
    REGIONS[region][1] for region in ("sidebar", "menu", "advert", "comments")
]
_BOILERPLATE_CUES = {
    cue
    for region, (tag, names) in REGIONS.items()
    if region != "article"
    for cue in (
        tag,
        "button",
        "select",
        *(f".{name}" for name in names.split() if "-" not in name),
    )
}
_HEADER_CUES = {"header", ".header"}


class Example(NamedTuple):
    """A page with one label per block: ``MAIN``, ``OTHER`` or ``UNKNOWN``."""

    page: Page
    labels: list[int]


def label_from_markup(page: Page) -> Example:
    """Label blocks from markup: article content is main text unless marked as boilerplate."""
    path_cues = [frozenset()]
    containers = page.frames()
    for i, element in enumerate(page.elements[1:], 1):
        boilerplate_cues = (
            set() if i in containers else _BOILERPLATE_CUES.intersection(element.cues)
        )
        path_cues.append(
            path_cues[element.parent] | boilerplate_cues | {element.tag} & {"article"}
        )

    def get_label(element_index: int) -> int:
        cues = path_cues[element_index]
        if "article" in cues and cues & _BOILERPLATE_CUES <= _HEADER_CUES:
            return (
                UNKNOWN
                if cues & _HEADER_CUES and page.elements[element_index].tag != "h1"
                else MAIN
            )
        return OTHER if cues & _BOILERPLATE_CUES else UNKNOWN

    return Example(page, [get_label(block.element) for block in page.blocks])


def label_from_text(page: Page, main_text: str) -> Example:
    """Label blocks against the ground-truth main text, in which blank lines separate blocks."""
    main_blocks = {" ".join(block.split()) for block in main_text.split("\n\n")}
    return Example(
        page, [MAIN if block.text in main_blocks else OTHER for block in page.blocks]
    )


def generate_synthetic_example(
    rng: random.Random, corpus_words: Sequence[str]
) -> Example:
    """Generate a labelled page with a random layout, filled with spans of ``corpus_words``."""
    builder = _SyntheticPageBuilder(rng, corpus_words)
    return Example(parse_page(builder.page()), builder.labels)


class _SyntheticPageBuilder:
    """Builds a random HTML page, recording each block's label in document order."""

    def __init__(self, rng: random.Random, corpus_words: Sequence[str]) -> None:
        self.labels = []
        self._dice, self._prose = rng, corpus_words
        self._semantic = rng.choice((0, 0.5, 1))
        self._named = rng.choice((0, 0.7, 1, 1))

    def page(self) -> str:
        top = self._some(0.6, self._header, self._menu, self._notice, self._advert)
        middle = (
            self._some(0.2, self._sidebar, self._menu, self._advert) + self._article()
        )
        middle += self._some(
            0.45, self._comments, self._sidebar, self._form, self._advert
        )
        middle += self._some(0.2, self._teasers)
        bottom = self._some(0.85, self._footer) + self._some(
            0.15, self._notice, self._advert
        )
        in_main = self._by(self._semantic / 3)
        middle = (
            self._misnamed("main", middle, 0.4) if in_main else self._wrapped(middle)
        )
        if "<h1>" in middle and len(middle) > 2 * len(top + bottom) and self._by(0.25):
            middle = self._misnamed("div", middle, 1)
        page = self._wrapped(top + middle + bottom)
        if "<h1>" in middle and self._by(0.05):
            page = f"<form>{page}</form>"
        return f"<html><body>{page}</body></html>" if self._by(0.9) else page

    def _article(self) -> str:
        title = (
            self._leaf("h1" if self._by(0.8) else "h2", 1, 12, MAIN)
            if self._by(0.9)
            else ""
        )
        paragraphs = [
            self._paragraph() for _ in range(self._dice.choice((1, 1, 2, 3, 5, 8, 14)))
        ]
        body = self._wrapped("".join(paragraphs) + self._some(0.1, self._links))
        if self._by(0.2):
            body += self._dice.choice((self._comments, self._footer, self._form))(
                marked=True
            )
        if self._by(self._semantic / 4):
            return f"<article>{self._headline(title)}{body}</article>"
        if self._by(self._semantic / 5):
            return self._misnamed("main", title + body, 0.4)
        if "<h1>" in title and self._by(self._semantic / 4):
            return self._misnamed("article", title + body, 1)
        return title + body if self._by(0.08) else self._region("article", title + body)

    def _headline(self, title: str) -> str:
        """Build an article header, whose class name may resemble that of the site header."""
        name = self._dice.choice(REGIONS["article"][1].split())
        attribute = f' class="{name}-header"' if self._by(self._named) else ""
        return f"<header{attribute}>{title}</header>"

    def _paragraph(self) -> str:
        kind = self._dice.choices(
            ("plain", "heading", "list", "quote", "aside"), (12, 2, 2, 1, 2)
        )
        max_words = self._dice.choice((6, 40, 90, 250))
        text = self._leaf(
            "p" if self._by(0.92) else "div", 1, max_words, MAIN, self._by(0.15) * 0.2
        )
        if kind == ["heading"]:
            return text + self._heading(MAIN, linked=self._by(0.25))
        if kind == ["list"]:
            list_tag, item_tag = self._dice.choice(
                ("ul li", "ol li", "dl dd", "tr td")
            ).split()
            items = (
                f"<{list_tag}>{self._several(2, 4, item_tag, 1, 15, MAIN)}</{list_tag}>"
            )
            return text + (f"<table>{items}</table>" if list_tag == "tr" else items)
        if kind == ["quote"]:
            tag = self._dice.choice(("blockquote", "pre", "figcaption"))
            return text + self._leaf(tag, 3, 40, MAIN)
        if kind == ["aside"]:
            build_aside = self._dice.choice(
                (self._advert, self._advert, self._sidebar, self._notice)
            )
            return text + build_aside(marked=True)
        return text

    def _menu(self) -> str:
        return self._region("menu", self._links())

    def _header(self) -> str:
        logo = self._leaf(self._dice.choice(("h1", "div")), 1, 4, linked=self._by(0.5))
        tagline = self._several(0, 1, "p", 2, 10)
        links = self._links() if self._by(0.5) else ""
        return self._region("header", logo + tagline + links, marked=not links)

    def _footer(self, marked: bool = False) -> str:
        inner = (self._links() if self._by(0.5) else "") + self._leaf(
            self._bare(), 2, 40, lead="©"
        )
        return self._region("footer", inner + self._several(0, 1, "p", 3, 40), marked)

    def _sidebar(self, marked: bool = False) -> str:
        has_paragraphs = self._by(0.5)
        inner = self._several(0, 1, "h3", 1, 3)
        inner += (
            self._several(1, 3, "p", 5, 70)
            if has_paragraphs
            else self._links(longest=9)
        )
        return self._region("sidebar", inner, marked or has_paragraphs)

    def _notice(self, marked: bool = False) -> str:
        inner = self._leaf(self._bare(), 4, 50)
        buttons = self._several(0, 2, "button", 1, 2)
        return self._region("notice", inner + buttons, marked or not buttons)

    def _advert(self, marked: bool = False) -> str:
        linked = self._by(0.4)
        inner = self._leaf(self._bare(), 1, 30, linked=linked)
        return self._region("advert", inner, marked or not linked)

    def _form(self, marked: bool = False) -> str:
        inner = (
            self._several(0, 2, "p", 2, 25) + self._leaf(self._bare(), 1, 4) + "<input>"
        )
        form = f"<form>{inner}{self._several(0, 1, 'button', 1, 2)}</form>"
        return self._region("form", form, marked) if self._by(0.5) else form

    def _comments(self, marked: bool = False) -> str:
        inner = self._several(0, 1, self._dice.choice(("h2", "h3")), 1, 2)
        has_author = self._by(0.6)
        tag = self._dice.choice(("div", "div", "li", "article"))
        for _ in range(self._dice.randint(1, 5)):
            comment = self._several(has_author, has_author, "div", 1, 4, linked=0.6)
            comment += self._wrapped(
                self._several(1, 2, "p", 3, self._dice.choice((30, 120)))
            )
            inner += f"<{tag}>{comment}</{tag}>"
        return self._region(
            "comments", inner, marked or not has_author or tag == "article"
        )

    def _teasers(self) -> str:
        """Build previews of other articles, each an element with a linked heading and excerpt."""
        inner = self._several(0, 1, self._dice.choice(("h2", "h3")), 1, 3)
        tag = self._dice.choice(("article", "article", "div", "li"))
        for _ in range(self._dice.randint(2, 4)):
            teaser = self._heading(OTHER, linked=True) + self._leaf("p", 5, 40)
            inner += f"<{tag}>{teaser}</{tag}>"
        return (
            self._region("sidebar", inner)
            if self._by(0.4)
            else f"<section>{inner}</section>"
        )

    def _heading(self, label: int, linked: bool) -> str:
        return self._leaf(self._dice.choice(("h2", "h3", "h4")), 1, 8, label, linked)

    def _region(self, region: str, inner: str, marked: bool = False) -> str:
        """Wrap ``inner`` in a container element for ``region``.

        ``marked`` forces a class name or semantic tag, for content that is otherwise
        indistinguishable from main text.
        """
        tag, names = REGIONS[region]
        has_class = self._by(self._named) or marked and self._by(0.8)
        if not (marked and not has_class or self._by(self._semantic) and self._by(0.7)):
            tag = self._dice.choice(("div", "div", "div", "section", "td"))
        attribute = f' class="{self._dice.choice(names.split())}"' if has_class else ""
        if has_class and region in ("advert", "notice") and self._by(0.3):
            return f"<span{attribute}>{inner}</span><hr>"
        element = f"<{tag}{attribute}>{self._wrapped(inner)}</{tag}>"
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _misnamed(self, tag: str, content: str, probability: float) -> str:
        """Wrap main content in a container that may get a misleading boilerplate class name."""
        name = self._dice.choice(self._dice.choice(_ASIDE_NAMES).split())
        attribute = f' class="{name}-enabled"' if self._by(probability) else ""
        return f"<{tag}{attribute}>{content}</{tag}>"

    def _wrapped(self, inner: str) -> str:
        while self._by(0.25):
            attribute = (
                f' class="{self._dice.choice(NEUTRAL_NAMES)}"'
                if self._by(self._named)
                else ""
            )
            inner = f"<div{attribute}>{inner}</div>"
        return inner

    def _links(self, longest: int = 3) -> str:
        if self._by(0.3):
            return self._leaf("div", 2, 12, linked=self._dice.uniform(0.7, 1.3))
        return f"<ul>{self._several(2, 6, 'li', 1, longest, linked=1)}</ul>"

    def _several(self, fewest: int, most: int, *leaf_args, **leaf_kwargs) -> str:
        count = self._dice.randint(fewest, most)
        return "".join(self._leaf(*leaf_args, **leaf_kwargs) for _ in range(count))

    def _leaf(self, tag, fewest, most, label=OTHER, linked=0.0, lead="") -> str:
        start = self._dice.randrange(len(self._prose))
        n_words = self._dice.randint(fewest, most)
        words = [
            self._prose[i % len(self._prose)] for i in range(start, start + n_words)
        ]
        n_linked = round(linked * n_words)
        link_text, plain_text = (
            html.escape(" ".join(part)) for part in (words[:n_linked], words[n_linked:])
        )
        text = f'{lead} <a href="/">{link_text}</a> {plain_text}'.strip()
        if self._by(0.05):
            text = f'<span class="{self._dice.choice(NEUTRAL_NAMES)}">{text}</span>'
        self.labels.append(label)
        return f"<{tag}>{text}</{tag}>" if tag else text

    def _some(self, probability: float, *builders) -> str:
        shuffled = self._dice.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self._by(probability))

    def _bare(self) -> str:
        return self._dice.choice(("", "p"))

    def _by(self, probability: float) -> bool:
        return self._dice.random() < probability
