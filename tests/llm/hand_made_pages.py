"""Handwritten, fictional HTML test pages. None are in the block labeller's training data."""

TITLE = "Harbour bridge reopens after repairs"
FIRST_PARAGRAPH = (
    "The old harbour bridge opened to traffic again on Monday, eighteen months after engineers "
    "found deep cracks in two of its piers."
)
SECOND_PARAGRAPH = (
    "Ferries carried most commuters during the closure, and the council says it will keep one "
    "route running until the end of the year."
)
THIRD_PARAGRAPH = (
    "Shop owners on the south bank expect their customers to come back slowly."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
ARTICLE_BLOCKS = [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]

LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/w>World</a><li><a href=/s>Sport</a></ul>"
)
MENU = f"<nav>{LINKS}</nav>"
FOOTER = "<footer><p>The Daily Tide, 4 Quay Street</p></footer>"
READER_COMMENT = "I crossed it this morning and the queue was as long as it ever was."
COOKIE_NOTICE = "This site uses cookies to give you the best experience. By staying you accept them."
COPYRIGHT_NOTICE = "Copyright 2024 The Daily Tide. All rights reserved."

# Maps each test case name to (page HTML, expected main text blocks).
PAGES = {
    "frame named after its sidebar": (
        f'{MENU}<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article>'
        f'<div class="sidebar"><p>{READER_COMMENT}</p></div></div>{FOOTER}',
        ARTICLE_BLOCKS,
    ),
    "frame that says where the sidebar is": (
        f'<div class="site sidebar-right">{MENU}<article>{ARTICLE_HTML}</article></div>{FOOTER}',
        ARTICLE_BLOCKS,
    ),
    "article with open comments": (
        f'{MENU}<article class="post comments-open">{ARTICLE_HTML}</article>{FOOTER}',
        ARTICLE_BLOCKS,
    ),
    "teaser after the story": (
        f"<main>{ARTICLE_HTML}</main><article><h2>Storm warning</h2><p>Gales are due.</p></article>",
        ARTICLE_BLOCKS,
    ),
    "named link in a sentence": (
        f'<article>{ARTICLE_HTML}<p>See <a class="related-link">the earlier report</a> for more.',
        [*ARTICLE_BLOCKS, "See the earlier report for more."],
    ),
    "section about related work": (
        f'<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><section id="related-work"><h2>Related work</h2>'
        f"<p>{SECOND_PARAGRAPH}</p></section></article>{FOOTER}",
        [TITLE, FIRST_PARAGRAPH, "Related work", SECOND_PARAGRAPH],
    ),
    "flat page with notices": (
        f"<body><p>{COOKIE_NOTICE}</p>{ARTICLE_HTML}<p>{COPYRIGHT_NOTICE}</p></body>",
        ARTICLE_BLOCKS,
    ),
    "notices in bare divisions": (
        f"<div>{COOKIE_NOTICE}</div>{ARTICLE_HTML}<div>{COPYRIGHT_NOTICE}</div>",
        ARTICLE_BLOCKS,
    ),
    "label and custom tag in a sentence": (
        f"<article>{ARTICLE_HTML}<p>Tolls are <label>two</label> euros <x-unit>a car</x-unit>.</article>",
        [*ARTICLE_BLOCKS, "Tolls are two euros a car."],
    ),
    "page inside a form": (
        f"<form>{MENU}<article>{ARTICLE_HTML}</article>{FOOTER}</form>",
        ARTICLE_BLOCKS,
    ),
    "anonymous divisions": (
        f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>3 Comments</h3><p>{READER_COMMENT}</p></div>"
        f"<div>{COPYRIGHT_NOTICE}</div>",
        ARTICLE_BLOCKS,
    ),
    "blog theme": (
        f'<body class="single has-sidebar"><div id="page"><header id="masthead"><h1>Tide</h1>{MENU}'
        f'</header><main><article class="post tag-social"><header class="entry-header"><h1>{TITLE}'
        f'</h1><div>3 May</div></header><div class="entry-content">{BODY}</div><div '
        f'class="share-buttons">Tell a friend</div></article><div id="comments"><ol><li><article>'
        f"<p>{READER_COMMENT}</article></ol></div></main><aside><p>{READER_COMMENT}</aside>{FOOTER}</div>",
        ARTICLE_BLOCKS,
    ),
    "advert and sign-up between paragraphs": (
        f'<div id="story"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">Boats for hire.</div><p>'
        f"{SECOND_PARAGRAPH}<form><label>Your address</label><input><button>Go</button></form><p>{THIRD_PARAGRAPH}"
        "</div>",
        ARTICLE_BLOCKS,
    ),
    "article that quotes a notice": (
        f"{MENU}<article>{ARTICLE_HTML}<p>{COPYRIGHT_NOTICE}</p></article>{FOOTER}",
        [*ARTICLE_BLOCKS, COPYRIGHT_NOTICE],
    ),
    "only a story": (ARTICLE_HTML, ARTICLE_BLOCKS),
    "only a sentence": ("<p>Only this.</p>", ["Only this."]),
    "no markup": (FIRST_PARAGRAPH, [FIRST_PARAGRAPH]),
    "only furniture": (MENU + FOOTER, []),
    "nothing": ("", []),
}
