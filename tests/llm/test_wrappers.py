"""Test article extraction on synthetic sites with known article text."""

import html
import random
import re
import sys
import time
from itertools import combinations

import pytest

from leadloom.llm import queries
from leadloom.llm.dom import parse, parse_all
from leadloom.llm.wrappers import (
    Slot,
    extract_articles,
    extract_main_text,
    simple_tree_match,
)
from leadloom.runtime import create_local_relation
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import with_clashing_columns
from tests.llm.sites import generate_random_site, make_random_sentence

PAGE_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1>
        <span>{noise}</span></header>{paragraphs}<aside>{noise}</aside><footer>{noise}</footer></article>
        <section id="comments">{articles}</section></main><form>{notice}<input></form><footer>{rotating}</footer>""",
    "named": """<div class="wrap has-sidebar"><div id="topMenu">{links}</div><div class="cookie-bar">{notice}</div>
        <div class="post"><h1>{title}</h1><div class="entry">{paragraphs}<div class="ad">{noise}</div></div></div>
        <div class="sidebar"><p>{noise}</div><div class="comments">{comments}</div></div>""",
    "unnamed": """<div>{links}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{paragraphs}</div>
        <div>{comments}</div><div>{rotating}</div>""",
    "obfuscated": """<div class="qa">{optional}<div class="zb"><h1>{title}</h1>{paragraphs}
        <div class="xc">{rotating}</div><p>{notice}</p>{links}
        <div class="kd">{comments}</div></div><div class="we"><p>{noise}</p></div></div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{links}<td><h1>{title}</h1>{paragraphs}
        <tr><td>{rotating}</table>""",
    "divisions": """<div class="a">{notice}</div><div class="b"><h1>{title}</h1>{divisions}</div>
        <div class="c">{rotating}</div>""",
    "wrapped": """<form id="page"><div>{links}</div><div><h1>{title}</h1>{paragraphs}</div>
        <div>{rotating}</div></form>""",
    "boxes": """<div>{links}</div><div><h1>{title}</h1><div>{boxes}</div></div><div>{comments}</div>""",
    "rows": """<div class="page"><div class="post-header"><h1>{title}</h1>{noise}</div>{rows}
        <div class="row"><div class="side"><p>{rotating}</p></div></div></div>""",
    "standfirst": """<div>{links}</div><div class="s"><div class="t"><h1>{title}</h1><p>{lead}</p></div>
        <div class="u">{rest}</div></div><div class="v"><p>{noise}</p></div>""",
    "lead": """<div>{links}</div><div class="s"><h1>{title}</h1><p class="t">{lead}</p><div class="u">{rest}</div></div>
        <div class="v"><p>{notice}</p></div>""",
    "sections": """<div>{links}</div><div class="q"><h1>{title}</h1>{sections}</div><div class="r">{comments}</div>""",
}
# Articles nested in blocks that look like boilerplate, and boilerplate with uncommon markup.
MISLEADING_LAYOUTS = {
    "layout class": """<div class="layout sidebar-left"><div><h2>{title}</h2>{paragraphs}</div><aside>{noise}</div>""",
    "state class": """<article class="post comments-open"><h2>{title}</h2>{paragraphs}</article><footer>{noise}""",
    "page form": """<form>{links}<div><h1>{title}</h1>{divisions}</div></form>""",
    "open header": """<header>{links}<div><h1>{title}</h1>{paragraphs}</div>""",
    "open menu": """<nav>{links}<article><p>{title}</p>{paragraphs}</article>""",
    "icon": """<svg><title/><style/></svg><article><h1 id="market-share">{title}</h1>{paragraphs}</article>""",
    "custom tags": """<site-header>{noise}</site-header><h1>{title}</h1>{paragraphs}<amp-ad>{noise}</amp-ad>""",
    "labels": """<article><h1>{title}</h1>{paragraphs}<ins class="adsbygoogle">{noise}</ins>
        <p itemprop="comment">{noise}<div class="widget">{noise}</div><section aria-label="Reader comments">{noise}""",
    "long comment": """<div><p>{title}</p>{paragraphs}</div>
        <div id="comments"><article><p>{notice} {notice} {notice} {notice} {notice} {noise}</article></div>""",
}


def site(layout, count, seed=0):
    """Yield ``count`` pairs of page HTML and expected article blocks for the given layout."""
    rng = random.Random(seed)
    notice = make_random_sentence(rng, 60)
    ads = [make_random_sentence(rng, 12) for _ in range(3)]
    shared_text = make_random_sentence(rng, 15)
    for _ in range(count):
        title, body = make_random_sentence(rng, 5), [
            make_random_sentence(rng, rng.randint(15, 50))
            for _ in range(rng.randint(2, 6))
        ]
        body += [shared_text] * (rng.random() < 0.3)
        comments = [make_random_sentence(rng, 25) for _ in range(rng.randint(0, 12))]
        page = (LAYOUTS | MISLEADING_LAYOUTS)[layout].format(
            title=title,
            paragraphs="".join(f"<p>{text}</p>" for text in body),
            divisions="".join(f"<div>{text}</div>" for text in body),
            boxes="".join(f"<div><p>{text}</p></div>" for text in body),
            rows="".join(
                f"<div class='row'><div class='text'><p>{text}</p></div></div>"
                for text in body
            ),
            lead=body[0],
            rest="".join(f"<p>{text}</p>" for text in body[1:]),
            sections="".join(f"<div class='part'><p>{text}</p></div>" for text in body),
            links=f"<ul>{''.join(f'<li><a href=/x/>{make_random_sentence(rng, 2)}</a>' for _ in range(rng.randint(3, 9)))}</ul>",
            comments="".join(
                f"<div><b>{make_random_sentence(rng, 1)}</b><p>{text}</p></div>"
                for text in comments
            ),
            articles="".join(f"<article><p>{text}</p></article>" for text in comments),
            optional=f"<div class='uv'>{notice}</div>" * rng.randint(0, 1),
            notice=notice,
            rotating=rng.choice(ads),
            noise=make_random_sentence(rng, 20),
        )
        yield f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{page}</body></html>", [
            title,
            *body,
        ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_blocks(layout):
    pages, articles = zip(*site(layout, 25))
    assert extract_articles(list(pages)) == list(articles)


@pytest.mark.parametrize(
    "layout",
    ["semantic", "named", "unnamed", "table", "wrapped", "divisions", "sections"],
)
def test_extracts_article_from_single_page_host(layout):
    for page, article in site(layout, 5):
        assert extract_articles([page]) == [article]


@pytest.mark.parametrize("count", [1, 25])
@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_handles_misleading_markup(layout, count):
    pages, articles = zip(*site(layout, count))
    assert extract_articles(list(pages)) == list(articles)


# Article sections whose ids, classes or headings resemble boilerplate. All of their text must be kept.
CONTENT_SECTIONS = [
    "<h2>Related works</h2><p>{0}</p><h2>Results</h2><p>{1}</p>",
    "<h2>Responses</h2><p>{0}</p><h3>Comments</h3><p>{1}</p><h2>Results</h2><p>{2}</p>",
    "<p>{0}</p><h2>Related works</h2><p>{1}</p>",
    "<section id='market-share'><h2>Market share</h2><p>{0}</p></section><section id='social-impact'>{1}</section>",
    "<section id='responses'><p>{0}</p></section><div id='ad-hoc-networks' class='cookie-recipe'><p>{1}</p></div>",
    "<p>{0} <span class='share-price'>12.50 a share</span> {1} <b class='notice'>mind this</b></p>",
    "<table><tr class='header'><th>Item<th>Note<tr><td>{0}<td class='comment'>{1}</table>",
]
# Boilerplate with similar ids, classes and headings. All of its text must be removed.
BOILERPLATE_SECTIONS = [
    "<div class='share-bar'>Share {0}</div><div class='acme-social'><a href=x>{1}</a> or <a href=y>{2}</a></div>",
    "<h2>Related works</h2><ul><li><a href=x>{0}</a><li><a href=y>{1}</a></ul>",
    "<h2>Responses</h2><div><b>Kim</b><p>{0}</p></div><h2>Leave a reply</h2><p>{1}</p>",
    "<h3>2 comments</h3><p>{0}</p><p>{1}</p><h3>Leave a comment</h3><form>{2}</form>",
    "<section id='acme-responses'><div><b>Kim</b><p>{0}</p></div></section><div class='acme-ad'>{1}</div>",
]


def test_keeps_content_sections_and_removes_boilerplate(spark, tmp_path):
    rng, rows, expected = random.Random(0), [], []
    for host_index, section in enumerate(CONTENT_SECTIONS + BOILERPLATE_SECTIONS):
        for page_index in range(11):
            article_html = f"<h1>{make_random_sentence(rng, 5)}</h1><p>{make_random_sentence(rng, 40)}</p><p>{make_random_sentence(rng, 40)}</p>"
            section_html = section.format(
                *(make_random_sentence(rng, 20) for _ in range(3))
            )
            url = f"http://{'big' if page_index else 'single'}{host_index}.example/{page_index}"
            rows.append(
                (
                    len(rows),
                    url,
                    f"<nav>Home</nav><article>{article_html}{section_html}</article><footer>End</footer>",
                )
            )
            expected.append(
                " ".join(
                    re.sub(
                        "<[^>]*>",
                        " ",
                        article_html + section_html * (section in CONTENT_SECTIONS),
                    ).split()
                )
            )
    create_local_relation(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_tuples(
        queries.page_main_text(spark, tmp_path), "page_id", "text"
    ) == list(enumerate(expected))


@pytest.mark.parametrize("unclosed", ["<font>", "<div>", "<section><b>"])
@pytest.mark.parametrize("count", [0, 125, 1_000])
def test_unclosed_tags_do_not_affect_extraction(unclosed, count):
    rng = random.Random(0)
    title, first, second, noise = (
        make_random_sentence(rng, num_words) for num_words in (5, 30, 30, 20)
    )
    body = f"<p>{first}</p><aside><div><p>{noise}</p></div></aside><p>{second}</p><form><p><b>{noise}</b></p></form>"
    for page in (
        f"{unclosed * count}<h1>{title}</h1>{body}",
        f"<article><h1>{title}</h1>{unclosed * count}{body}",
    ):
        assert extract_articles([page]) == [[title, first, second]]


def test_extracts_short_articles_using_site_template():
    rng = random.Random(0)
    articles = [
        [make_random_sentence(rng, num_words) for num_words in sizes]
        for sizes in [(5,), (5, 2), (5, 30), (5, 30, 30)] * 4
    ]
    layout = "<div><div><p>{}<p>{}</div><div><h1>{}</h1><p>{}</div></div>"
    pages = [
        layout.format(
            make_random_sentence(rng, 15),
            make_random_sentence(rng, 15),
            title,
            "<p>".join(body),
        )
        for title, *body in articles
    ]
    assert extract_articles(pages) == articles


@pytest.mark.parametrize("paragraph", ["<div>{1}</div>", "<div id='{0}'>{1}</div>"])
@pytest.mark.parametrize("width", [10, 22, 23, 40])
def test_removes_ads_regardless_of_paragraph_count(width, paragraph):
    rng = random.Random(0)
    ads = [make_random_sentence(rng, 12) for _ in range(3)]
    articles = [
        [make_random_sentence(rng, num_words) for num_words in (5, *[20] * width)]
        for _ in range(12)
    ]
    layout = "<div class='zb'><h1>{}</h1>{}<div class='xc'>{}</div></div>"
    pages = []
    for title, *body in articles:
        divs = "".join(
            paragraph.format("".join(rng.choices("qwxyz", k=8)), text) for text in body
        )
        pages.append(layout.format(title, divs, rng.choice(ads)))
    assert extract_articles(pages) == articles


@pytest.mark.parametrize(
    "widths, place", [([10], 3), ([10], 10), ([40], 3), ([40], 40), (range(5, 40), 40)]
)
def test_detects_ads_with_paragraph_markup_by_position(widths, place):
    rng = random.Random(0)
    ads = [make_random_sentence(rng, 12) for _ in range(3)]
    pages = []
    articles = [
        [
            make_random_sentence(rng, num_words)
            for num_words in (5, *[20] * rng.choice(widths))
        ]
        for _ in range(12)
    ]
    for title, *body in articles:
        body.insert(place, rng.choice(ads))
        pages.append(
            f"<div><h1>{title}</h1>" + "".join(f"<div>{text}</div>" for text in body)
        )
    assert extract_articles(pages) == articles


def test_aligns_pages_with_many_distinct_blocks_within_time_limit():
    rng = random.Random(0)
    articles = [[make_random_sentence(rng, 8) for _ in range(3_000)] for _ in range(3)]
    pages = [
        "<article>"
        + "".join(
            f"<div id={''.join(rng.choices('qwxyz', k=12))}>{text}</div>"
            for text in article
        )
        for article in articles
    ]
    start_time = time.process_time()
    assert extract_articles(pages) == articles and time.process_time() - start_time < 20


def test_preserves_repeated_cells_in_data_tables():
    rng = random.Random(0)
    layout = "<div>Menu</div><div><h1>{}</h1><p>{}<p>{}<table><tr><th>{}<th>{}<tr><td>{}<td>{}</table></div>"
    prose = [
        [make_random_sentence(rng, num_words) for num_words in (5, 30, 30)]
        for _ in range(10)
    ]
    articles = [
        [
            *blocks,
            "Item",
            "In stock",
            make_random_sentence(rng, 2),
            rng.choice(["yes", "no"]),
        ]
        for blocks in prose
    ]
    assert extract_articles([layout.format(*blocks) for blocks in articles]) == articles


def test_precision_and_recall_on_random_layouts():
    correct_chars = extracted_chars = expected_chars = 0
    for seed in range(1_000, 1_100):
        pages, articles = zip(*generate_random_site(seed, 10))
        for blocks, article in zip(extract_articles(list(pages)), articles):
            correct_chars += sum(map(len, set(blocks) & set(article)))
            extracted_chars = extracted_chars + sum(map(len, blocks))
            expected_chars = expected_chars + sum(map(len, article))
    assert (
        correct_chars >= 0.97 * extracted_chars
        and correct_chars >= 0.97 * expected_chars
    )


def test_detecting_unmarked_boilerplate_requires_cross_page_alignment():
    pages, articles = zip(*site("obfuscated", 25))
    assert len(extract_articles([pages[0]])[0]) > len(articles[0])


@pytest.mark.parametrize("copies", [2, 3, 20])
def test_preserves_articles_in_duplicate_and_near_duplicate_pages(copies):
    [(page, article)] = site("unnamed", 1)
    duplicate_pages = [
        page.replace("</body>", f"<footer>{i}</footer></body>") for i in range(copies)
    ]
    assert extract_articles(duplicate_pages) == [article] * copies
    edited_articles = [[*article[:-1], f"Edit {i}."] for i in range(copies)]
    assert (
        extract_articles(
            [page.replace(article[-1], blocks[-1]) for blocks in edited_articles]
        )
        == edited_articles
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;p&gt; &bogus; 1 < 2</p>",
            ["a & b é😀 <p> &bogus; 1 < 2"],
        ),
        (
            "<p> un<b>broken</b>\n word<br>next<P CLASS='x>y'>second",
            ["unbroken word next", "second"],
        ),
        (
            "<script>'</p><p>no'</script><style>p{}</style><!--<p>no--><!--><p>yes<!-- open",
            ["yes"],
        ),
        (
            "<p>a <span hidden>no</span>b<svg><text>no</text></svg> <i style='display: none'>no</i>c",
            ["a b c"],
        ),
        (
            "<article>x<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>y</article>",
            list("xabcdy"),
        ),
        (
            "<article><p>See <a href=x>this</a> now.<p><a href=y>A link</a></article>",
            ["See this now.", "A link"],
        ),
        ("<nav>menu</nav><form><p>Sign up</p></form><footer>end</footer>", []),
        (
            "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>",
            ["x = 1 # one"],
        ),
        ("plain text", ["plain text"]),
        (f"<p>&#{'9' * 5_000};", ["\ufffd"]),
    ],
    ids=range(10),
)
def test_markup_edge_cases(page, blocks):
    assert extract_articles([page]) == [blocks]


@pytest.mark.parametrize(
    "piece",
    "<div>x|<p>x</p>|<b>x |<div>x</div>|<ul><li>x|x </span>|<h1>x</h1>".split("|"),
)
def test_preserves_all_text_in_large_and_deeply_nested_pages(piece):
    start_time = time.process_time()
    [blocks] = extract_articles([f"<article>{piece * 20_000}"])
    assert (
        " ".join(blocks).count("x") == 20_000 and time.process_time() - start_time < 20
    )


def test_malformed_html_yields_only_visible_words_in_order():
    # Synthetic, deliberately malformed markup.
    tags = "div p h1 h2 h4 li ul article main section nav header form table td a b template svg".split()
    markup = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    markup += ["<div class=ad>", "<h3>Comments</h3>", "<br>"]
    rng = random.Random(0)
    for _ in range(300):
        pages = [
            "".join(
                rng.choice(
                    [f" w{n:02} " * rng.choice([1, 15]), *rng.choices(markup, k=2)]
                )
                for n in range(size)
            )
            for size in rng.choices(range(60), k=rng.randint(1, 5))
        ]
        for page, blocks in zip(pages, extract_articles(pages), strict=True):
            words = [
                word for block in blocks for word in block.split() if word != "Comments"
            ]
            assert words == sorted(words) and set(words) <= set(page.split())


def test_simple_tree_match_preserves_sibling_order():
    def make_tree(tag, *children):
        return Slot(
            tag,
            "",
            [],
            [
                make_tree(child) if isinstance(child, str) else child
                for child in children
            ],
        )

    left = make_tree("r", make_tree("a", "x", "y"), "b", "c")
    right = make_tree("r", "c", make_tree("a", "y"), "c")
    assert simple_tree_match(left, right) == (8, [(0, 1, [(1, 0, [])]), (2, 2, [])])
    assert simple_tree_match(left, make_tree("other")) == (0, [])


def test_simple_tree_match_agrees_with_brute_force():
    rng = random.Random(1)

    def make_tree(depth):
        children = [
            make_tree(depth - 1) for _ in range(rng.randint(0, 4) if depth else 0)
        ]
        return Slot(rng.choice("aab"), rng.choice(["", "x"]), [], children)

    def compute_best_score(left, right):
        left_children = left.children
        right_children = right.children
        alignments = (
            (a, b)
            for n in range(5)
            for a in combinations(left_children, n)
            for b in combinations(right_children, n)
        )
        children_score = max(
            sum(map(compute_best_score, *alignment)) for alignment in alignments
        )
        return (
            1 + (left.name == right.name) + children_score
            if left.tag == right.tag
            else 0
        )

    for left, right in ((make_tree(2), make_tree(2)) for _ in range(60)):
        assert simple_tree_match(left, right)[0] == compute_best_score(left, right)


def test_vectorised_and_loop_tree_matching_agree(monkeypatch):
    rng = random.Random(0)

    def make_tree(tag, widths):
        children = (
            [
                make_tree(rng.choice("ab"), widths[1:])
                for _ in range(rng.randint(0, widths[0]))
            ]
            if widths
            else []
        )
        return Slot(tag, rng.choice(["", "x", "y"]), [], children)

    pairs = [
        (make_tree("r", (20, 3, 2)), make_tree("r", (20, 3, 2))) for _ in range(60)
    ]
    results = []
    for threshold in (1, 10**9):
        monkeypatch.setattr("leadloom.llm.wrappers._ARRAY_PAIRS", threshold)
        results.append([simple_tree_match(*pair) for pair in pairs])
    assert results[0] == results[1]


def test_extract_main_text_handles_hosts_cohorts_and_edge_cases(spark, as_if_large):
    cases = [
        (f"https://Big.example:80/{n}", *page)
        for n, page in enumerate(site("obfuscated", 90))
    ]
    cases += [
        (f"small.example/{n}", *page) for n, page in enumerate(site("table", 8, seed=1))
    ]
    cases += [
        (None, "<p>no address", ["no address"]),
        ("", None, []),
        ("http://x.example", "", []),
    ]
    rows = [(page_id, *row) for page_id, row in enumerate(cases)] + [
        (None, None, None, [])
    ]
    rows += rows[:2]
    pages_df = with_clashing_columns(
        create_local_relation(spark, [row[:3] for row in rows], PAGE_SCHEMA),
        "host",
        "blocks",
        "cohort",
    )
    actual_df = extract_main_text(pages_df.repartition(3), cohort_pages=30)
    expected = [
        dict(page_id=page_id, url=url, blocks=blocks)
        for page_id, url, _, blocks in rows
    ]
    assert collect_sorted_tuples(
        actual_df, "page_id", "url", "blocks"
    ) == collect_sorted_tuples(expected)
    assert (
        records(extract_main_text(create_local_relation(spark, [], PAGE_SCHEMA))) == []
    )


def make_article_pages(layout, count, extras, seed=0):
    """Yield (HTML, expected blocks) for pages with a title and three paragraphs, cycling through ``extras``."""
    rng = random.Random(seed)
    for i in range(count):
        title, *body = article = [
            make_random_sentence(rng, num_words) for num_words in (5, 30, 30, 30)
        ]
        element_id = "".join(rng.choices("qwxyz", k=10))
        extra = extras[i % len(extras)]
        yield layout.format(
            story=f"<h1>{title}</h1><p>{'<p>'.join(body)}</p>",
            extra=extra,
            name=element_id,
        ), article


def assert_extracts_articles(spark, cases, **options):
    rows = [
        (page_id, f"http://big.example/{page_id}", page)
        for page_id, (page, _) in enumerate(cases)
    ]
    actual_rows = (
        extract_main_text(create_local_relation(spark, rows, PAGE_SCHEMA), **options)
        .orderBy("page_id")
        .collect()
    )
    mismatch_count = sum(
        row.blocks != article
        for row, (_, article) in zip(actual_rows, cases, strict=True)
    )
    assert mismatch_count == 0
    assert extract_articles([page for page, _ in cases]) == [
        article for _, article in cases
    ]


@pytest.mark.parametrize("box", ["<div class='zb'>", "<div>", "<div id='{name}'>"])
def test_removes_ads_repeated_only_across_cohorts(spark, box):
    ads = [make_random_sentence(random.Random(-i), 12) for i in range(1, 201)]
    layout = box + "{story}<div class='xc'>{extra}</div></div>"
    assert_extracts_articles(spark, list(make_article_pages(layout, 1_000, ads)))


@pytest.mark.parametrize("notice", ["<p>{extra}</p>", "<div class='kd'>{extra}</div>"])
def test_removes_notice_from_site_section_split_across_cohorts(spark, notice):
    section_pages = make_article_pages(
        "<div class='we'>{story}" + notice + "</div>",
        10,
        [make_random_sentence(random.Random(2), 20)],
        seed=1,
    )
    assert_extracts_articles(
        spark,
        [
            *make_article_pages("<div class='zb'>{story}</div>", 1_000, [""]),
            *section_pages,
        ],
    )


def test_preserves_articles_duplicated_across_cohorts(spark, as_if_large):
    cases = [
        (f"{page}<footer>{i % 3}", article)
        for page, article in site("lead", 20)
        for i in range(5)
    ]
    assert_extracts_articles(spark, cases, cohort_pages=8)
    assert_extracts_articles(spark, cases[:5] * 10, cohort_pages=8)


def test_main_text_matches_article_element_on_sample_data(spark, data_dir, sample):
    expected = []
    for page in sample("pages"):
        article = (
            re.search("<article>(.*)</article>|$", page["html"] or "", re.S)[1] or ""
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append(
            dict(page_id=page["page_id"], url=page["url"], text=text, n_chars=len(text))
        )
    assert collect_sorted_tuples(
        queries.page_main_text(spark, data_dir)
    ) == collect_sorted_tuples(expected)


def test_batch_parsing_matches_single_page_parsing():
    def flatten_tree(tree):
        return [
            (
                n.tag,
                n.name,
                n.furniture,
                n.main,
                n.suspect,
                n.text,
                n.linked,
                len(n.children),
            )
            for n in tree.walk()
        ]

    span = '<span class="comment">note</span>'
    pages = [
        f"<div>a {span} b</div>",
        f"<pre>a {span} b</pre>",
        f"<p hidden>{span}</p><p>c",
        f"<div>{span}<p>d",
    ]
    assert list(map(flatten_tree, parse_all(pages))) == [
        flatten_tree(parse(page)) for page in pages
    ]


def test_normalises_all_unicode_whitespace():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        assert [node.text for node in parse(f"<p>{space}a{space}b{space}</p>").walk()][
            -1
        ] == "a b"
