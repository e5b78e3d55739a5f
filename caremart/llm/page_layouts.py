"""Synthetic training pages: a sampled article's words in a random layout with known labels.

Crawls rarely include ground-truth main text, and a sample may cover few layouts. These pages mimic
the variation in real ones: regions are marked by tag, by class/id or not at all, names can be
misleading, and teasers can resemble articles. Classifying them correctly requires combining tag
paths, words and context.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from html import escape
from string import ascii_lowercase

from caremart.llm.page_furniture import BOILERPLATE_REGIONS, BoilerplateRegion

# Main content container: a semantic tag, <article> in <main>, a class name, a plain div, or none.
_MAIN_CONTENT_MARKERS = (
    "article",
    "article",
    "main",
    "both",
    "name",
    "name",
    "div",
    "",
    "",
)
# Generic prefixes and suffixes that sites add to any region's class or id.
_NAME_PREFIXES = (
    "site page main top bottom post entry article user left right global js".split()
)
_NAME_SUFFIXES = "area box bar block container wrap wrapper list section inner content body text".split()
_MAIN_CONTENT_NAMES = (
    "content main post entry story article main-content post-content entry-content article-body "
    "story-text post-body page-content blog-post"
).split()
# Class names for article parts and the layout wrappers around the article.
_PART_NAMES = "lead intro text section block body inner note caption title byline list box".split()
_WRAPPER_NAMES = "site page layout wrapper wrap container row column grid".split()
_WRAPPER_FEATURES = (
    "sidebar sidebar sidebar header nav menu footer ads comments modal".split()
)
_STATES = "left right open closed enabled fixed active".split()
# Boilerplate hints that are also article topics, so they can appear in section anchors.
_TOPICS = "related related social share popular legal search side notice discussion menu".split()
# English, German, French and Spanish stop words, which carry no signal about a block's label.
_COMMON_WORDS = (
    "the the of and and to to a a in is that it for on with as was by this we you your our us are "
    "be at or from have has not all more also may will can their they said new up off get here now "
    "use like most next der die und das ist zum diese alle le les des et ce à aussi tous el los "
    "de que este todos"
).split()
_PHRASES = [
    phrase for region in BOILERPLATE_REGIONS.values() for phrase in region.phrases
]
_PHRASE_WORDS = re.findall(r"\w+", " ".join(_PHRASES).lower())
# Article block templates: (parent tags, block tag, max words, max repeats).
_ARTICLE_PARTS = (
    ("", "h2", 8, 1),
    ("", "h3", 8, 1),
    ("", "h4", 8, 1),
    ("", "pre", 60, 1),
    ("", "div", 90, 1),
    ("", "blockquote", 60, 1),
    ("blockquote", "p", 60, 2),
    ("div", "p", 90, 2),
    ("ul", "li", 15, 4),
    ("ul", "li", 80, 3),
    ("ol", "li", 20, 4),
    ("dl", "dd", 20, 2),
    ("figure", "figcaption", 15, 1),
    ("table tr", "td", 4, 4),
    ("table tbody tr", "th", 3, 3),
)


def generate_synthetic_page(
    article: Sequence[str], seed: int
) -> tuple[str, list[bool]]:
    """Return HTML built from ``article`` (random words if empty) and per-block main text labels."""
    builder = _PageBuilder(article, random.Random(seed))
    builder.compose()
    return "".join(builder.markup), builder.labels


class _TextSampler:
    """Samples word spans from an article, with a varying fraction of words randomly replaced."""

    def __init__(self, article: Sequence[str], rng: random.Random):
        self._chance = rng
        article_words = [escape(word) for word in article] or [
            self.made_up() for _ in range(100)
        ]
        common_cutoff = rng.choice([0, 0.3, 0.5])
        phrase_cutoff = rng.choice([0, 0.03])
        self._words = []
        for word in article_words * (1 + 200 // len(article_words)):
            draw = rng.random()
            candidates = (
                _PHRASE_WORDS
                if draw < phrase_cutoff
                else _COMMON_WORDS if draw < common_cutoff else [word]
            )
            self._words.append(rng.choice(candidates))

    def made_up(self) -> str:
        return "".join(
            self._chance.choices(ascii_lowercase, k=self._chance.randint(4, 9))
        )

    def run(self, max_words: int) -> str:
        count = self._chance.randint(
            1, max_words if self._chance.random() < 0.6 else max_words // 5 + 1
        )
        start = self._chance.randrange(len(self._words) - count)
        text = " ".join(self._words[start : start + count]).rstrip(".,") or "."
        return text[0].upper() + text[1:] if self._chance.random() < 0.8 else text

    def sentences(self, max_words: int = 90) -> str:
        link = f" {self.link(4)} {self.run(20)}" if self._chance.random() < 0.15 else ""
        return self.run(max_words) + link + ("." if self._chance.random() < 0.8 else "")

    def link(self, max_words: int = 3) -> str:
        return f"<a href=/>{self.run(max_words)}</a>"

    def phrase(self, phrases: Sequence[str]) -> str:
        number = self._chance.randint(1, 30) + self._chance.choice([0, 2000])
        return (
            self._chance.choice(phrases)
            .replace("#", str(number))
            .replace("*", self.run(3))
        )


class _PageBuilder:
    """Builds a synthetic page, accumulating its HTML and one label per block."""

    def __init__(self, article: Sequence[str], rng: random.Random):
        self.markup: list[str] = []
        self.labels: list[bool] = []
        self._chance = rng
        self._any = rng.choice
        self._wording = _TextSampler(article, rng)
        self._mark = self._any(_MAIN_CONTENT_MARKERS)
        self._paragraph_tag = self._any(["p"] * 8 + ["div", ""])
        self._is_marked = self._mark not in ("div", "")
        self._naming = self._any([1, 1, 0.7, 0] if self._is_marked else [1, 0.5, 0, 0])
        self._crowding = self._any(
            [0, 0.15, 0.3, 0.3, 0.5, 0.7] if self._mark else [0, 0.1, 0.4]
        )

    def compose(self) -> None:
        with self._perhaps(0.6, "html"), self._perhaps(0.7, "body"), self._perhaps(
            0.05, "form"
        ):
            self._small_print("notice")
            self._some("header", "menu", "advert")
            with self._frame(), self._frame():
                self._some(self._any(["sidebar", "menu", "header", "notice"]))
                self._stray(0.15)
                if self._happens(0.97) or not self.labels:
                    self._story()
                self._stray(0.35)
                self._some("share", "related", "comments", "sidebar", "form")
            self._small_print("footer")
            self._some(self._any(["footer", "notice", "menu"]))

    def _story(self) -> None:
        tags = {"both": "article", "name": self._any(["div", "div", "section", "td"])}
        has_class = self._mark == "name" or self._is_marked and self._happens(0.4)
        name = self._any(_MAIN_CONTENT_NAMES) if has_class else ""
        if has_class and self._happens(0.25):
            name += f" {self._any([*_WRAPPER_FEATURES, *['comments'] * 4])}-{self._any(_STATES[2:])}"
        headline_position = self._any(
            ["inside"] * 4 + ["header", "before", "none", "none"]
        )
        with self._perhaps(self._mark == "both", "main"):
            if headline_position == "before":
                self._headline("h1")
            with self._perhaps(
                bool(self._mark), tags.get(self._mark, self._mark), name
            ):
                self._opening(headline_position)
                with self._perhaps(
                    0.25 * self._is_marked, "div", self._any(_MAIN_CONTENT_NAMES)
                ):
                    for _ in range(self._any([1, 1, 1, 2, 3, 4])):
                        self._section()
                if self._happens(0.3):
                    self._some("share", "related", "footer", "comments")
            if self._mark == "both":
                self._some("related", "comments")

    def _opening(self, headline_position: str) -> None:
        if headline_position == "header" and self._is_marked:
            with self._element(
                "header", self._any(["", "", "entry-header", "post-header"])
            ):
                if self._happens(0.8):
                    self._headline("h1")
                if self._happens(0.5):
                    self._block(self._any(["p", "div"]), self._wording.run(6))
        elif headline_position == "inside":
            self._headline(self._any(["h1", "h1", "h1", "h2"]))

    def _headline(self, tag: str) -> None:
        mimics_boilerplate = self._is_marked and self._happens(0.1)
        self._block(
            tag,
            (
                self._wording.phrase(_PHRASES)
                if mimics_boilerplate
                else self._wording.run(12)
            ),
            True,
        )

    def _section(self) -> None:
        has_anchor = bool(self._mark) and self._happens(0.15)
        anchor = (
            f"{self._any([*_TOPICS, *_COMMON_WORDS[:8]])}-{self._wording.made_up()}"
        )
        with self._perhaps(has_anchor, "section", anchor, "id"):
            if has_anchor and self._happens(0.8):
                self._block("h2", anchor.replace("-", " ").capitalize(), True)
            for idx in range(self._any([1, 1, 2, 3, 5])):
                if idx and self._mark and self._happens(self._crowding / 2):
                    self._region(
                        BOILERPLATE_REGIONS[
                            self._any(["advert", "form", *BOILERPLATE_REGIONS])
                        ],
                        True,
                    )
                self._paragraph()

    def _paragraph(self) -> None:
        """Add main text. In a marked article, this may be a bare link or a boilerplate phrase."""
        sampler = self._wording
        if self._happens(0.3):
            parent_tags, tag, max_words, max_repeats = self._any(_ARTICLE_PARTS)
            self.markup += [f"<{parent}>" for parent in parent_tags.split()]
            for _ in range(self._chance.randint(1, max_repeats)):
                sample_text = sampler.run if max_words < 10 else sampler.sentences
                linked = tag == "li" and self._is_marked and self._happens(0.1)
                self._block(
                    tag, (sampler.link if linked else sample_text)(max_words), True
                )
            self.markup += [f"</{parent}>" for parent in reversed(parent_tags.split())]
        elif self._is_marked and self._happens(0.2):
            ambiguous_text = (
                sampler.link(120) if self._happens(0.6) else sampler.phrase(_PHRASES)
            )
            self._block("p", ambiguous_text, True)
        else:
            name = self._any(_PART_NAMES) if self._happens(0.1) else ""
            text = sampler.sentences(self._any([20, 60, 150]))
            self._block(self._paragraph_tag, text, True, name)

    def _stray(self, probability: float) -> None:
        """Randomly add boilerplate beside a marked article, distinguishable only by position."""
        if not (self._is_marked and self._happens(probability)):
            return
        if self._happens(0.5):
            with self._element("div"):
                self._block("p", self._wording.sentences())
        else:
            self._teaser(
                "article",
                linked=self._mark in ("article", "name") or self._happens(0.3),
            )

    def _some(self, *region_types: str) -> None:
        for region_type in region_types:
            if self._happens(self._crowding):
                is_marked = self._happens(self._naming)
                use_random_type = is_marked and self._happens(0.2)
                self._region(
                    BOILERPLATE_REGIONS[
                        (
                            self._any(list(BOILERPLATE_REGIONS))
                            if use_random_type
                            else region_type
                        )
                    ],
                    is_marked,
                )

    def _small_print(self, region_type: str) -> None:
        """Add a notice or footer with fixed probability, as even minimal pages often have them."""
        if self._happens(0.5):
            self._region(BOILERPLATE_REGIONS[region_type], self._happens(self._naming))

    def _region(self, region: BoilerplateRegion, is_marked: bool) -> None:
        """Add a boilerplate region. Only regions identified by markup may hold atypical text."""
        if not is_marked:
            with self._perhaps(bool(self._mark) or 0.3, "div"):
                self._usual_content(region)
            return
        use_semantic_tag = region.tags and self._happens(0.35)
        tag = self._any(
            region.tags
            if use_semantic_tag
            else ["div", "div", "div", "div", "section", "ul"]
        )
        name = (
            ""
            if use_semantic_tag and self._happens(0.7)
            else self._name_around(self._any(region.hints))
        )
        if self._happens(0.25):
            block_tag = tag if use_semantic_tag else self._any(["div", "div", "p"])
            self._block(block_tag, self._wording.sentences(40), name=name)
            return
        with self._element(tag, name, self._any(["class", "class", "id"])):
            if "header" in region.tags and self._happens(0.6):
                self._block("h1", self._wording.run(self._any([4, 30])))
                if self._happens(0.5):
                    return
            if self._happens(0.4):
                self._usual_content(region)
                return
            for _ in range(self._any([1, 1, 2, 3])):
                with self._perhaps(0.3, self._any(["div", "article"])):
                    inner_tag = self._any(
                        ["p", "p", "p", "p", "p", "div", "h1", "h2", "h3", "li"]
                    )
                    self._block(
                        inner_tag, self._wording.sentences(self._any([8, 30, 90]))
                    )

    def _usual_content(self, region: BoilerplateRegion) -> None:
        sampler = self._wording
        repeats = range(self._chance.randint(1, 4))
        if region.form == "lines":
            lines = [
                sampler.phrase(region.phrases) for _ in range(self._any([1, 1, 1, 2]))
            ]
            link = [sampler.link()] if self._happens(0.2) else []
            self._block(self._any(["p", "div"]), " ".join(lines + link))
            return
        if region.form != "links" or self._happens(0.2):
            self._block(self._any(["h2", "h3", "h4"]), sampler.phrase(region.phrases))
        if region.form == "links" and self._happens(0.4):
            self._block(
                self._any(["p", "div"]), " | ".join(sampler.link() for _ in repeats)
            )
        elif region.form == "links":
            with self._element("ul"):
                for _ in range(len(repeats) + 1):
                    self._block("li", sampler.link())
        else:
            for _ in repeats:
                (self._teaser if region.form == "teasers" else self._remark)("div")

    def _teaser(self, tag: str, linked: bool = True) -> None:
        with self._element(tag, self._any(["", "", "card", "post"])):
            if linked or self._happens(0.6):
                title = self._wording.link(10) if linked else self._wording.run(10)
                self._block(self._any(["h2", "h3"]), title)
            if not linked or self._happens(0.6):
                self._block("p", self._wording.sentences(25))

    def _remark(self, tag: str) -> None:
        with self._perhaps(0.5, tag):
            if self._happens(0.3):
                self._block(
                    "div", self._wording.phrase(["* says:", "* wrote # days ago", "*"])
                )
            self._block(self._any(["p", "p", "div"]), self._wording.sentences(50))

    def _frame(self) -> AbstractContextManager:
        """Return an optional wrapper for the article, often named after boilerplate it contains."""
        name = self._any(_WRAPPER_NAMES)
        if self._happens(0.4):
            feature = self._any(_WRAPPER_FEATURES)
            state = self._any(_STATES)
            variants = [
                f"{name} {feature}-{state}",
                f"content-{feature}-{name}",
                f"layout-{feature}",
            ]
            name = self._any(variants)
        return self._perhaps(0.35 if self._mark else 0.1, "div", name)

    def _name_around(self, hint: str) -> str:
        prefix = [self._any(_NAME_PREFIXES)] if self._happens(0.25) else []
        return "-".join(
            [
                *prefix,
                hint,
                *([self._any(_NAME_SUFFIXES)] if self._happens(0.3) else []),
            ]
        )

    def _block(
        self, tag: str, text: str, is_main: bool = False, name: str = ""
    ) -> None:
        with self._perhaps(bool(tag), tag, name):
            self.markup.append(text if tag else f"{text}<hr>")
        self.labels.append(is_main)

    @contextmanager
    def _element(
        self, tag: str, name: str = "", attribute: str = "class"
    ) -> Iterator[None]:
        self.markup.append(f'<{tag} {attribute}="{name}">' if name else f"<{tag}>")
        yield
        self.markup.append(f"</{tag}>")

    def _perhaps(
        self, probability: float, *element_args: str
    ) -> AbstractContextManager:
        return (
            self._element(*element_args)
            if self._happens(probability)
            else nullcontext()
        )

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
