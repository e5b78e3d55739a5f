"""Tests for main text extraction. All pages, including malformed ones, are synthetic."""

import html
import random
import re

import numpy as np
import pytest

from caremart.llm.block_features import PageFeatures, extract_page_features
from caremart.llm.frames import read_table
from caremart.llm.html_blocks import extract_leaf_blocks
from caremart.llm.main_text import extract_main_text, main_texts, train_labeller
from caremart.llm.page_furniture import infer_weak_labels
from caremart.llm.page_layouts import generate_synthetic_page
from caremart.operators.frames import literal_table
from tests.llm.hand_made_pages import PAGES
from tests.llm.support import generate_text, read_table_rows
from tests.support import to_multiset

BOILERPLATE_TEMPLATES = [
    "<header><h1>{}</h1></header>",
    "<nav><ul><li><a href=/>{}</a></ul></nav>",
    '<div id="cookie-notice"><p>{}</p></div>',
    "<aside><p>{}</p></aside>",
    '<div class="sideBar"><h3>{}</h3></div>',
    "<form><label>{}</label></form>",
    '<section class="comments"><article><p>{}</p></article></section>',
    '<div class="ad">{}</div>',
    "<footer><p>{}</p></footer>",
]
CONTENT_TEMPLATES = [
    "<p>{}</p>",
    "<h2>{}</h2>",
    "<ul><li>{}</ul>",
    "<pre>{}</pre>",
    "<p><a href=x>{}</a></p>",
]
WRAPPER_TEMPLATES = [
    "<article>{}</article>",
    "<main>{}</main>",
    '<div class="post-content">{}</div>',
]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n e<p>&lt;f&gt; &amp;amp; &#233;&nbsp;g",
            ["a bc d e", "<f> &amp; é g"],
        ),
        ("<title>t</title><script>'</p>'</SCRIPT>a<!-- <p>b -->c<style>d", ["ac"]),
        (
            '<div title="a>b">c<p>d</p>e</div>1 < 2<hr>f<img alt',
            ["c", "d", "e", "1 < 2", "f"],
        ),
        (
            "a<span hidden>b<span>c</span>d</span>e<svg/>f<svg><text>g</text></svg>",
            ["aef"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></i></div>d", ["a", "b", "c", "d"]),
        ("<div>" * 50_000 + "deep" + "<a <a " * 50_000, ["deep"]),
        ("&#" + "9" * 5000 + ";&#xD800;", ["\N{REPLACEMENT CHARACTER}" * 2]),
        ("&#" + "0" * 5000 + "65;&#00000000066 &#0001114109;", ["AB \U0010fffd"]),
        (
            "<p>a <label>b</label> <x-y>c</x-y><button>d</button> <b id=x>e<p>f",
            ["a b c e", "f"],
        ),
    ],
    ids=range(9),
)
def test_splits_pages_into_visible_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_assigns_block_to_innermost_enclosing_element():
    page = (
        "<div><i class=a> b </i></div><p><i class=c>d</i> <a>e</a></p><nav><a>f</nav>g"
    )
    blocks = extract_leaf_blocks(page)
    assert [(block.element.tag, block.link_share) for block in blocks] == [
        ("i", 0),
        ("p", 1 / 3),
        ("nav", 1),
        ("", 0),
    ]
    assert (
        blocks[0].element.parent.characters == 1 and blocks[-1].element.characters == 6
    )


@pytest.mark.parametrize(
    ("page", "labels"),
    [
        (
            "<nav>a</nav><main><article>b<div class=ad>c</div></article></main>d",
            [0, 1, np.nan, 0],
        ),
        ("<main>a</main><article>b</article>", [np.nan] * 2),
        ("<div>a</div>", [np.nan]),
    ],
    ids=range(3),
)
def test_infers_weak_labels_only_from_unambiguous_markup(page, labels):
    np.testing.assert_equal(infer_weak_labels(extract_leaf_blocks(page)), labels)


@pytest.fixture(scope="module")
def labeller(spark, samples):
    return train_labeller(read_table(spark, samples, "pages"))


def test_extracts_exact_article_from_every_sample_page(spark, data_dir, labeller):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        blocks = [
            re.sub("<[^>]*>", " ", block)
            for block in re.split("</?p>|</?h1>", inner_html)
        ]
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    sample_dir = str(data_dir / "sf0.1")
    extracted_df = extract_main_text(read_table(spark, sample_dir, "pages"), labeller)
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        (row["page_id"], extract_article(row["html"]))
        for row in read_table_rows(sample_dir, "pages")
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_handwritten_pages(labeller, name):
    page, blocks = PAGES[name]
    assert main_texts(labeller, [page.encode()])[0][0] == "\n\n".join(blocks)


def test_classifies_all_blocks_of_long_deeply_nested_page(labeller):
    rng = random.Random(2)
    blocks = [generate_text(rng, rng.choice([1, 5, 80])) for _ in range(5000)]
    comments_html = "<div class=comments>" + f"<p>{generate_text(rng, 20)}" * 500
    page = f"{'<div>' * 2000}<nav>a</nav><article><p>{'<p>'.join(blocks)}</article>{comments_html}"
    assert main_texts(labeller, [page.encode()]) == [("\n\n".join(blocks), 5501, 5000)]


def test_generalizes_to_unseen_layouts_and_lengths(labeller):
    """Interleaved boilerplate uses the article's vocabulary, so only markup distinguishes it."""
    rng = random.Random(0)
    num_errors = 0
    num_blocks = 0

    def generate_boilerplate(count):
        return "".join(
            template.format(generate_text(rng, 30))
            for template in rng.sample(BOILERPLATE_TEMPLATES, count)
        )

    for length in [*[1, 2, 5, 20] * 50, 3000]:
        texts = [generate_text(rng, rng.choice([1, 5, 80])) for _ in range(length)]
        inner_html = "".join(
            rng.choice(CONTENT_TEMPLATES).format(text)
            + generate_boilerplate(rng.randrange(2))
            for text in texts
        )
        # Replace h1 tags: inside an article, a header's h1 would count as the headline.
        article_html = rng.choice(WRAPPER_TEMPLATES).format(
            inner_html.replace("h1>", "p>")
        )
        unrelated_html = f"<div><p>{generate_text(rng, 60)}</p></div>"
        blocks, content_texts = extract_leaf_blocks(
            generate_boilerplate(3)
            + article_html
            + unrelated_html
            + generate_boilerplate(4)
        ), set(texts)
        predictions = labeller.predict(extract_page_features(blocks)) > 0.5
        num_errors += np.sum(
            predictions != [block.text in content_texts for block in blocks]
        )
        num_blocks += len(blocks)
    assert num_errors < 0.005 * num_blocks


def test_model_outperforms_markup_baseline_and_feature_ablations(labeller):
    rng = random.Random(3)
    synthetic_pages = [
        generate_synthetic_page(generate_text(rng, 200, "cc").split(), 7 << 40 | n)
        for n in range(600)
    ]
    page_blocks = [extract_leaf_blocks(page) for page, _ in synthetic_pages]
    page_features = PageFeatures.joined(
        [extract_page_features(blocks) for blocks in page_blocks]
    )
    true_labels = np.concatenate([labels for _, labels in synthetic_pages])

    def compute_error_rate(model=labeller, features=page_features):
        return np.mean((model.predict(features) > 0.5) != true_labels)

    weak_labels = np.concatenate([infer_weak_labels(blocks) for blocks in page_blocks])
    baseline_error_rates = {
        "markup, where it decides": np.mean(
            (weak_labels != true_labels)[~np.isnan(weak_labels)]
        ),
        "no paths": compute_error_rate(
            labeller._replace(name_vectors=0 * labeller.name_vectors)
        ),
        "no words": compute_error_rate(
            labeller._replace(word_vectors=0 * labeller.word_vectors)
        ),
        "no context": compute_error_rate(
            features=page_features._replace(block_counts=np.ones(len(true_labels), int))
        ),
    }
    assert compute_error_rate() < 0.01
    assert (
        min(baseline_error_rates.values()) > 3 * compute_error_rate()
    ), baseline_error_rates


def test_supervised_training_learns_context_dependent_labels(spark):
    """Every block is a plain div, and all blocks after 'Replies' are reader comments."""
    rng, rows = random.Random(1), []
    for _ in range(400):
        paragraphs, replies = (
            [generate_text(rng, 20) for _ in range(rng.randint(1, 7))] for _ in "ab"
        )
        page = "".join(
            f"<div>{block}</div>" for block in [*paragraphs, "Replies", *replies]
        )
        rows.append((page, "\n\n".join(paragraphs)))
    train_df = literal_table(spark, rows[:300], "html string, known string")
    results = main_texts(
        train_labeller(train_df, main_text_col="known"),
        [p.encode() for p, _ in rows[300:]],
    )
    assert (
        sum(text == expected for (text, *_), (_, expected) in zip(results, rows[300:]))
        >= 98
    )
