"""Tests for article extraction on synthetic sites in several HTML layouts, and for the suffix array against brute force."""

from collections import Counter
from html import escape
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import html_repeats
from spendlens.llm.html_blocks import parse
from spendlens.llm.html_extraction import (
    RepeatConfig,
    compute_block_coverage,
    extract_main_text,
    parse_into_shards,
)
from spendlens.llm.suffix_array import find_shared_ngrams, build_suffix_array
from tests.factories import records, values
from tests.llm.corpora import sort_rows, generate_text, table, with_conflicting_columns

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav>
        <main><article><header><h1>{title}</h1></header>{upper}
        <div class="ad-slot">{advert}</div>{lower}<section id="comments">{comments}</section></article></main>
        <aside>{blurb}</aside><form><label>Your name</label></form><footer>{notice}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topNav">{menu}</div><div class="post"><h1>{title}</h1>
        <div class="post-body">{upper}{lower}</div></div><div class="comment-list">{comments}</div>
        <div class="sidebar">{blurb}</div></div><div class="cookie">{notice}</div>""",
    "unnamed": """<div><div>{menu}</div><div><p>{blurb}</p></div><div><h1>{title}</h1>{upper}<div>{advert}</div>{lower}
        <p>{notice}</p></div><div>{comments}</div></div>""",
    "cryptic": """<div class="k1">{notice}</div><div class="k2"><div class="k3"><h2>{title}</h2>{upper}</div>
        <div class="k4"><p>{advert}</p></div><div class="k3">{lower}</div></div><div class="k5">{comments}</div>
        <div class="k6"><p>{blurb}</p></div>""",
    "boxes": """<div class="b"><p>{blurb}</div>
        <div class="b"><div class="t">{title}</div>{upper}<div>Advert</div>{lower}
        <div>Share this</div></div><div class="b"><h3>Readers say</h3>{comments}<p>{advert}</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{upper}{lower}<td><p>{blurb}<p>{advert}
        <tr><td>{notice}</table></form>""",
}


def generate_site_pages(
    layout: str, size: int = 16, adverts: int = 3
) -> list[tuple[str, str]]:
    """Return an (HTML, expected article text) pair per page. The boilerplate is far longer than any article."""
    rng, site_pages = Random(layout), []
    for page_index in range(size):
        title, *paragraphs = (
            f"{generate_text(rng.randint(4, 40), (layout, page_index, n))} & so"
            for n in range(5)
        )
        html_paragraphs = [
            f"<p>{escape(paragraph).replace(' ', ' <em>', 1)}</em></p>"
            for paragraph in paragraphs
        ]
        html = LAYOUTS[layout].format(
            title=escape(title),
            upper="".join(html_paragraphs[:2]),
            lower="".join(html_paragraphs[2:]),
            menu="".join(
                f'<a href="/{n}">{generate_text(2, (page_index, n))}</a> '
                for n in range(5)
            ),
            advert=generate_text(20, ("advert", page_index % adverts)),
            blurb=generate_text(400, "blurb"),
            notice=generate_text(15, "notice"),
            comments="".join(
                f"<div><b>reader</b><p>{generate_text(30, (n, title))}</p></div>"
                for n in range(page_index % 4)
            ),
        )
        head = f"<head><title>{escape(title)} | Site</title></head>"
        site_pages.append(
            (f"<html>{head}<body>{html}</body></html>", "\n".join([title, *paragraphs]))
        )
    return site_pages


def pages(rows):
    column_types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    columns = {
        name: (dtype, [row[i] for row in rows])
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return with_conflicting_columns(table(**columns))


def extract_main_texts(htmls, repetition=RepeatConfig()):
    rows = [
        (page_id, f"http://made-up.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    return [
        text
        for _, text in values(
            extract_main_text(pages(rows), repetition), "page_id", "text"
        )
    ]


@pytest.mark.parametrize("depth", [1, 3, 8, 200])
def test_suffix_array_and_shared_ngram_counts_match_brute_force(depth):
    rng = np.random.default_rng(depth)
    sequences = [
        np.append(rng.integers(0, 2, size), 2 + i)
        for i, size in enumerate([40, 0, 70, 5])
    ]
    tokens = np.concatenate(sequences)
    stream_ids = np.repeat(range(4), [len(sequence) for sequence in sequences])
    prefixes = [tokens[i : i + depth].tolist() for i in range(len(tokens))]
    assert build_suffix_array(tokens, depth)[0].tolist() == sorted(
        range(len(tokens)), key=prefixes.__getitem__
    )
    expected_counts = [
        len(
            {
                stream_id
                for stream_id, other in zip(stream_ids, prefixes)
                if other == prefix
            }
        )
        for prefix in prefixes
    ]
    first_positions, counts = find_shared_ngrams(tokens, stream_ids, depth, np.ones(4))
    assert counts.tolist() == expected_counts and first_positions.tolist() == [
        prefixes.index(prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_in_every_shard(layout):
    htmls, articles = zip(*generate_site_pages(layout, 60))
    assert extract_main_texts(htmls, RepeatConfig(shard_bytes=200_000)) == list(
        articles
    )


@pytest.mark.parametrize("shard_bytes", [RepeatConfig.shard_bytes, 15_000])
def test_removes_rare_boilerplate_regardless_of_shard_size(shard_bytes):
    htmls, articles = zip(*generate_site_pages("unnamed", 60, adverts=30))
    assert extract_main_texts(htmls, RepeatConfig(shard_bytes=shard_bytes)) == list(
        articles
    )


def test_duplicate_pages_reprints_and_main_content_slot_are_detected_per_host_across_shards():
    def build_two_column_html(seed, left_words, right_words):
        return f'<div class="l"><p>{generate_text(left_words, (seed, "l"))}</div><div class="r"><p>{generate_text(right_words, seed)}</div>'

    htmls_by_host = [
        [html for html, _ in generate_site_pages(layout, 12, adverts=6)]
        for layout in LAYOUTS
    ]
    htmls_by_host.append(
        [generate_site_pages("unnamed", 1)[0][0]] * 12 + [None, "", "<p>short"]
    )
    htmls_by_host.append(
        [f"{generate_site_pages('boxes', 1)[0][0]}<!-- {i} -->" for i in range(12)]
    )
    rows = [
        (f"http://host{host}.example/", html)
        for host, htmls in enumerate(htmls_by_host)
        for html in htmls
    ]
    rows += [
        (None, build_two_column_html(i, 40, 20 if i < 5 else 60)) for i in range(6)
    ]
    pages_df = pages([(page_id, *row) for page_id, row in enumerate(rows)])
    unsharded, sharded = (
        values(
            extract_main_text(pages_df, RepeatConfig(shard_bytes=size)),
            "page_id",
            "text",
        )
        for size in (2**30, 1500)
    )
    assert sharded == unsharded and sharded[-1][1] == generate_text(40, (5, "l"))


def test_pages_with_null_id_and_url_are_distributed_across_shards():
    htmls = [html for html, _ in generate_site_pages("named", 60)]
    nulls = [None] * 60
    pages_df = table(
        page_id=(pa.int64(), nulls), url=(pa.string(), nulls), html=(pa.string(), htmls)
    )
    shards_df = parse_into_shards(
        pages_df.coalesce(1), RepeatConfig(shard_bytes=sum(map(len, htmls)) // 6)
    )
    shard_sizes = values(shards_df.selectExpr("size(pages) AS size"), "size")
    assert sum(shard_sizes) == 60 and max(shard_sizes) <= 20


def test_duplicate_rows_are_deduplicated_in_shards_and_restored_in_output():
    htmls, articles = zip(*generate_site_pages("named"))
    page_ids = [*range(len(htmls)), *[3] * 500]
    pages_df = table(
        page_id=(pa.int64(), page_ids),
        url=(pa.string(), [None] * len(page_ids)),
        html=(pa.string(), [htmls[page_id] for page_id in page_ids]),
    )
    shard_pages_df = parse_into_shards(pages_df, RepeatConfig()).selectExpr(
        "inline(pages)"
    )
    assert values(shard_pages_df, "copies") == [*[1] * (len(htmls) - 1), 501]
    assert values(extract_main_text(pages_df), "page_id", "text") == [
        (page_id, articles[page_id]) for page_id in sorted(page_ids)
    ]


def test_removing_unmarked_boilerplate_requires_repeat_detection():
    htmls, articles = zip(*generate_site_pages("unnamed"))
    assert set(
        extract_main_texts(htmls, RepeatConfig(min_pages=100, min_sitewide_pages=100))
    ).isdisjoint(articles)


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_keeps_article_reprinted_on_most_pages_of_host(layout):
    site_pages = generate_site_pages(layout, 2)
    site_pages += [
        (site_pages[0][0] + f"<!-- {i} -->", site_pages[0][1]) for i in range(30)
    ]
    htmls, articles = zip(*site_pages)
    assert extract_main_texts(htmls) == list(articles)


def test_parse_decodes_entities_trims_whitespace_and_skips_hidden_content():
    html = """<style>p{}</style><script>"<p>no</p>"</script><![odd]>
        <p> a &amp;amp;\n b&#233;<b>c</b><span hidden>no</span>
        <p>d<br>e<!-- <p>no --><ul><li>f<li>g</ul></i></div><div style="display: none"><p>no</div>1 < 2"""
    assert [block.text for block in parse(html).blocks] == [
        "a &amp; béc",
        "d",
        "e",
        "f",
        "g",
        "1 < 2",
    ]


def test_returns_one_row_per_edge_case_page():
    long_text = generate_text(100_000, "long")
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://b.example/", "", ""),
        (3, "http://c.example/", "<nav>only a menu</nav>", ""),
        (None, None, "bare text", "bare text"),
        *[(4, "no scheme", "<p>twice", "twice")] * 2,
        (5, "http://d.example/", "<div>" * 20_000 + long_text, long_text),
    ]
    assert values(extract_main_text(pages(cases))) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def reference_coverage(htmls, repetition):
    """For each distinct page, flag the blocks mostly covered by n-grams found on at least two, many, and nearly all pages."""
    ngram_size, streams = repetition.min_tokens, {}
    for html in htmls:
        lines = [
            [f"<{block.element.tag}>", *block.text.split()]
            for block in parse(html).blocks
        ]
        tokens = [
            token
            for line in lines
            for token in line + [None] * (ngram_size - len(line))
        ]
        streams[html] = lines, [
            tuple(tokens[i : i + ngram_size])
            for i in range(len(tokens) - ngram_size + 1)
        ]
    page_counts = Counter(
        ngram for _, ngrams in streams.values() for ngram in set(ngrams)
    )
    shares = (repetition.common_share, repetition.sitewide_share)
    thresholds = [
        2,
        *(max(repetition.min_sitewide_pages, share * len(streams)) for share in shares),
    ]
    for html, (lines, ngrams) in streams.items():
        starts = np.cumsum([0, *(max(len(line), ngram_size) for line in lines)])
        block_positions = [
            set(range(start, start + len(line))) for start, line in zip(starts, lines)
        ]
        covered_positions = [
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if page_counts[ngram] >= threshold
                for offset in range(ngram_size)
            }
            for threshold in thresholds
        ]
        yield html, [
            [
                len(positions & covered) >= repetition.most * len(positions)
                for covered in covered_positions
            ]
            for positions in block_positions
        ]


def test_block_coverage_matches_reference_per_host(monkeypatch):
    rng = Random(0)
    repetition = RepeatConfig(shard_bytes=5000, min_sitewide_pages=4)
    phrases = [generate_text(rng.randint(1, 14), seed) for seed in range(40)]

    def generate_block():
        sampled_phrases = rng.choices(
            phrases, [1 / rank for rank in range(1, 41)], k=rng.randint(1, 3)
        )
        return f"<{rng.choice(['p', 'p', 'li'])}>{' '.join(sampled_phrases)} {generate_text(rng.randint(0, 1), rng.random())}"

    htmls_by_host = [
        [
            f"<h1>{phrases[0]}{''.join(generate_block() for _ in range(8))}"
            for _ in range(size)
        ]
        for size in (60, 12, 1)
    ]
    rows = [
        (host, html)
        for host, htmls in enumerate(htmls_by_host)
        for html in htmls + htmls[:1] * 5
    ]
    rng.shuffle(rows)
    expected = [dict(reference_coverage(htmls, repetition)) for htmls in htmls_by_host]
    monkeypatch.setattr(html_repeats, "_BUCKET_RUNS", 500)
    shards_df = parse_into_shards(
        pages(
            [
                (page_id, f"http://h{host}/", html)
                for page_id, (host, html) in enumerate(rows)
            ]
        ),
        repetition,
    )
    seen_flag_counts = set()
    for shard in records(
        compute_block_coverage(shards_df, repetition)
        .join(shards_df, "shard")
        .select("flags", "pages.page_id")
    ):
        flags = np.frombuffer(shard["flags"], bool).reshape(3, -1).T.tolist()
        shard_pages = [rows[page_id] for page_id in shard["page_id"]]
        assert flags == [
            block_flags
            for host, html in shard_pages
            for block_flags in expected[host][html]
        ]
        seen_flag_counts |= set(map(sum, flags))
    assert seen_flag_counts == {0, 1, 2, 3}


def test_keeps_all_article_sections_regardless_of_length_or_topic_class_names():
    layouts = [
        "<main><h1>{}</h1><section><p>{}</p></section><section><p>{}</p></section></main>",
        '<main><h1>{}</h1><section class="lead"><p>{}</p></section><section class="end"><p>{}</p></section></main>',
        "<div><h1>{}</h1><section><p>{}</p></section><section><p>{}</p></section></div>",
        '<article><h1>{}</h1><div class="body"><p>{}</p></div><div class="postscript"><p>{}</p></div></article>',
        '<article class="post category-social-media tag-cookies"><h2>{}</h2><p>{}</p><p>{}</p></article>',
        '<article><h1>{}</h1><p>{}</p><section id="related-work"><p>{}</p></section></article>',
    ]
    rows, articles = [], []
    for host, layout in enumerate(layouts):
        for page_index in range(12):
            sections = [
                generate_text(size, (host, page_index, size))
                for size in (5, 200, 40 if page_index % 2 else 2)
            ]
            html = f"<nav>{generate_text(9, 'menu')}</nav>{layout.format(*sections)}<footer>{generate_text(9, 'footer')}</footer>"
            rows.append((len(rows), f"http://h{host}.example/", html))
            articles.append("\n".join(sections))
    assert values(extract_main_text(pages(rows)), "page_id", "text") == list(
        enumerate(articles)
    )


def test_removes_common_trailing_notices_but_keeps_quotations_and_reprints():
    notices = {80: generate_text(30, "notice"), 45: generate_text(12, "appeal")}
    quotation = generate_text(30, "quotation")
    articles = [
        [generate_text(size, (page_index, size)) for size in (5, 20)]
        + [quotation] * (page_index < 3)
        for page_index in range(55)
    ]
    articles += articles[-1:] * 45
    htmls = [
        f"<!-- {page_index} --><article><h1>{title}</h1>"
        + "".join(
            f"<p>{text}</p>"
            for text in body
            + [
                notice
                for page_count, notice in notices.items()
                if page_index < page_count
            ]
        )
        for page_index, (title, *body) in enumerate(articles)
    ]
    texts = extract_main_texts(htmls)
    assert texts[:54] + texts[80:] == [
        "\n".join(article) for article in articles[:54] + articles[80:]
    ]
