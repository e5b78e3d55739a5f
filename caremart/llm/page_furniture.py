"""Common web page boilerplate regions and their typical tags, class/id names and phrases.

These heuristics are used only to generate training labels, never as features for the labeller.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from caremart.llm.block_features import iter_opened_elements
from caremart.llm.html_blocks import Block, Element


class BoilerplateRegion(NamedTuple):
    """A type of boilerplate region, with its HTML ``tags``, class/id ``hints`` and typical phrases.

    ``form`` is the content type: 'links', 'lines' of its phrases, 'teasers' or 'remarks' (reader
    comments). The last two use one of the phrases as a heading.
    """

    tags: list[str]
    hints: list[str]
    form: str
    phrases: list[str]


def _make_region(tags: str, hints: str, form: str, phrases: str) -> BoilerplateRegion:
    return BoilerplateRegion(tags.split(), hints.split(), form, phrases.split("|"))


# In phrases, '*' is a placeholder for a name and '#' for a number.
BOILERPLATE_REGIONS = {
    "header": _make_region(
        "header",
        "header masthead topbar banner branding logo",
        "links",
        "*|Skip to content",
    ),
    "menu": _make_region(
        "nav nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar toc",
        "links",
        "Menu|Navigation|Sections|You are here:",
    ),
    "notice": _make_region(
        "dialog",
        "notice cookie cookies consent gdpr alert modal popup dialog paywall disclaimer",
        "lines",
        "We use cookies to improve your experience.|This website uses cookies. Accept or decline."
        "|By continuing to browse this site you agree to our use of cookies and privacy policy."
        "|Accept all cookies|Please enable JavaScript in your browser to view this site."
        "|We and our partners use cookies to personalise content and ads. Manage consent settings."
        "|Diese Website verwendet Cookies. Akzeptieren|Ce site utilise des cookies. Accepter"
        "|Este sitio utiliza cookies. Aceptar",
    ),
    "advert": _make_region(
        "aside",
        "ad ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
        "lines",
        "Advertisement|Sponsored by *|Buy now and save #% off!|Limited offer: free shipping, "
        "click here|Anzeige|Publicité|Publicidad",
    ),
    "sidebar": _make_region(
        "aside",
        "sidebar sidebar side aside widget widgets complementary rail",
        "links",
        "Categories|Archives|Recent posts|Most read|Tags",
    ),
    "related": _make_region(
        "aside",
        "related related recommended recommendations popular trending teaser teasers",
        "teasers",
        "Related articles|Related posts|You may also like|Read next|More stories|Mehr zum Thema"
        "|À lire aussi|Artículos relacionados",
    ),
    "share": _make_region(
        "footer",
        "share sharing social follow tags",
        "lines",
        "Share this article|Share on Facebook Twitter LinkedIn Email|Follow us on Instagram"
        "|Print this page|Teilen|Partager|Compartir",
    ),
    "form": _make_region(
        "form form search",
        "newsletter subscribe subscription signup login search form",
        "lines",
        "Subscribe to our newsletter|Sign up to get the latest news in your inbox.|Enter your "
        "email address|Log in or register|Search this site|Newsletter abonnieren|Abonnez-vous"
        "|Suscríbete",
    ),
    "comments": _make_region(
        "",
        "comments comments comment replies reply respond responses discussion disqus",
        "remarks",
        "Comments|# comments|Reader comments|# responses|Leave a reply|Kommentare|Commentaires"
        "|Comentarios",
    ),
    "footer": _make_region(
        "footer",
        "footer footer foot contentinfo copyright colophon legal imprint",
        "lines",
        "© # *|© *. All rights reserved.|Copyright # * Inc. All rights reserved.|Copyright © # *"
        "|Copyright (c) # * Ltd.|Privacy policy · Terms of service · Contact|Powered by *"
        "|© # * Alle Rechte vorbehalten. Impressum Datenschutz|Tous droits réservés."
        "|Todos los derechos reservados.",
    ),
}
_BOILERPLATE_TAGS = frozenset(
    tag for region in BOILERPLATE_REGIONS.values() for tag in region.tags
)
_BOILERPLATE_HINTS = frozenset(
    hint for region in BOILERPLATE_REGIONS.values() for hint in region.hints
)


def infer_weak_labels(blocks: Sequence[Block]) -> np.ndarray:
    """Infer weak training labels from markup: 1 for main text, 0 for boilerplate, NaN if ambiguous.

    A page is labelled only if it has exactly one ``article`` or ``main`` outside menus and asides.
    Blocks inside that element with boilerplate tags or class/id hints are left unlabelled.
    """
    content_roots: dict[Element | None, Element | None] = {None: None}
    flagged_by_tag = {None: False}
    flagged_by_hint = {None: False}
    for element in (
        element for opened in iter_opened_elements(blocks) for element in opened
    ):
        flagged_by_tag[element] = flagged_by_tag[
            element.parent
        ] or element.tag in _BOILERPLATE_TAGS - {"form"}
        has_hint = element.tag == "form" or not _BOILERPLATE_HINTS.isdisjoint(
            element.hints
        )
        flagged_by_hint[element] = flagged_by_hint[element.parent] or has_hint
        is_content_root = (
            element.tag in ("article", "main") and not flagged_by_tag[element]
        )
        content_roots[element] = (
            element if is_content_root else content_roots[element.parent]
        )

    elements = [block.element for block in blocks]
    if len({content_roots[element] for element in elements} - {None}) != 1:
        return np.full(len(blocks), np.nan)
    in_content = np.array([content_roots[element] is not None for element in elements])
    is_flagged = np.array(
        [flagged_by_tag[element] or flagged_by_hint[element] for element in elements]
    )
    return np.where(in_content & is_flagged, np.nan, in_content)
