"""All sites and pages in these tests are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.llm import queries
from tailback.llm.html_slots import ROOT, Template, main_text
from tailback.llm.html_templates import infer_templates, extract_main_text
from tailback.llm.html_tokens import Page
from tailback.sources.tables import create_small_dataframe
from tests.llm.support import (
    RandomTextGenerator,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Only the first layout uses semantic markup. The others require template inference across pages.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>"
    "{body}<div class='shareBar'>{ad}</div></article><section id=comments>{comments}</section>"
    "</main><aside>{ad}</aside><form><label>Mail</label></form><footer>{legal}</footer>",
    "opaque": "<div class=k>{menu}</div><div class=m><div class=c><h1>{title}</h1>{body}"
    "<div class=z>{ad}</div><p>Tell your friends about us.</p></div><div class=r>{comments}</div>"
    "</div><div class=f><p>{legal}</p></div>",
    "bare": "<div>{menu}</div><div><h1>{title}</h1><div>{body}</div></div><div>{legal}</div>",
    "table": "<table><tr><td colspan=2>{menu}<tr><td>{ad}<td><h1>{title}</h1>{body}"
    "<tr><td>{legal}</table>",
    "parts": "<div class=k>{menu}</div><div class=c><h1>{title}</h1>{parts}</div><p>{legal}",
}


def make_site_pages(layout: str, num_pages: int) -> list[tuple[str, str, str]]:
    """Return (url, html, article text) for each page. The legal text is longer than any article."""
    text_gen = RandomTextGenerator(len(layout))
    pages = []
    ads = [text_gen(12), text_gen(9)]
    legal = text_gen(400)
    for n in range(num_pages):
        title, paragraphs = text_gen(5), [text_gen(40) for _ in range(1 + n % 4)]
        comments = [
            f"<div class=x><b>{text_gen(1)}</b> {text_gen(50)}</div>"
            for _ in range(n % 3)
        ]
        html = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{text}" for text in paragraphs),
            parts="".join(f"<div class=t>{text}</div>" for text in paragraphs),
            menu="".join(
                f"<a href='/{word}'>{word}</a> " for word in text_gen.words(6)
            ),
            comments="".join(comments),
            ad=ads[n % 2],
            legal=legal,
        )
        pages.append(
            (f"https://{layout}.test/{n}", html, " ".join([title, *paragraphs]))
        )
    return pages


def make_template(*classes: tuple[list[int], int]) -> Template:
    fields = ("class_id", "tokens", "pages", "repeats")
    return Template(
        [dict(zip(fields, (n, *spec, False))) for n, spec in enumerate(classes, 1)]
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a&amp;b &lt;i&gt;&#233;<b>c</b>d<br>e\n\t f<p>g", "a&b <i>écd e f g"),
        (
            '<script>x="</p>"</script><!-- <p>no --><p title="a>b">1 < 2<style>p{}',
            "1 < 2",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        ("<form><div class=has-sidebar><h1>T</h1><p>text</div></form>", "T text"),
        ("<p>a <span class=ad>b <span>c</span> d</span> e<div hidden>f</div>", "a e"),
        (
            "<article><header><h1>T</h1>by me</header><p>a<footer>tags</footer></article>",
            "T a",
        ),
        ("<div><a href=x>an unclosed link</div><div>text</div>", "text"),
        ("<ARTICLE><ul><li>a<li>b</ul></i></div><svg/>c", "a b c"),
        (
            "<div class=css-3ad9f>text</div><div id=ad300x250>a longer advert</div>",
            "text",
        ),
        ("<article class='post tag-social category-ads'><p>text</article>", "text"),
        (
            "<article><p>some text<div><a href=1>earlier</a> | <a href=2>later</a>",
            "some text",
        ),
        (
            "<article><p>some text<div><div>Sponsored</div><p>buy</div><p>more",
            "some text more",
        ),
        (
            "<article><p>some text<h2>2 Comments</h2><div>yes</div><div>no</div>",
            "some text",
        ),
        (
            "<article><p>a lengthy text<div><h2>Related work</h2>a",
            "a lengthy text Related work a",
        ),
        (
            "<article><p>the longest text<table><tr><th>Comments<td>3",
            "the longest text Comments 3",
        ),
        ("<article><h1>Comments</h1><p>text</article>", "Comments text"),
    ],
)
def test_extracts_main_text_from_markup_alone(html, text):
    assert main_text(Page(html), Template()) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/ \"'=x&", "<p>", "</p>", "<div>", "</div>", "<td>", "<!--"]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = main_text(Page("".join(fragments)), Template())
    assert text == " ".join(text.split())


def test_classes_must_be_ordered_and_nested():
    template = make_template(([1, 2, 3], 9), ([4, 5], 5), ([6, 7], 3))
    assert template.nesting([1, 4, 6, 7, 5, 99, 4, 5, 2, 3]) == {1: ROOT, 2: 1, 3: 2}
    assert template.nesting([1, 5, 4, 2, 3]) == {1: ROOT, 2: None}
    assert template.nesting([1, 4, 2, 5, 6, 7, 3]) == {1: ROOT, 2: None, 3: 1}
    assert template.nesting([1, 6, 4, 7, 5, 2, 3])[3] is None


def test_templates_extract_articles_without_semantic_markup(spark):
    pages = [page for layout in LAYOUTS for page in make_site_pages(layout, 12)]
    pages_df = create_small_dataframe(
        spark, [(n, *page[:2]) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    templates = infer_templates(pages_df.repartition(3))
    result = extract_main_text(pages_df, templates)
    assert collect_sorted_rows(result, "url", "text") == sorted(
        (url, text) for url, _, text in pages
    )
    markup_only_urls = [
        url for url, html, text in pages if main_text(Page(html), Template()) == text
    ]
    assert all("semantic" in url for url in markup_only_urls)
    classes = templates.filter("host = 'opaque.test'").first().classes
    comment_class, layout_class = sorted(classes, key=lambda row: row.pages)
    assert (layout_class.pages, layout_class.parent, layout_class.repeats) == (
        12,
        ROOT,
        False,
    )
    assert (comment_class.pages, comment_class.parent, comment_class.repeats) == (
        8,
        layout_class.class_id,
        True,
    )


def test_removes_trailing_records_and_keeps_article_sections(spark):
    # host -> (container markup, item markup, whether the items belong to the article)
    trailing_blocks = {
        "replies": (
            "<div class=r>{}</div>",
            "<div class=x><p>{}</p><div>Reply</div></div>",
            False,
        ),
        "list": ("<ol>{}</ol>", "<li><div><p>A reader wrote:<p>{}</div>", False),
        "nested": ("{}", "<article><p>{}</article>", False),
        "notes": ("{}", "<div class=n><p>Note<div><p>{}</div></div>", True),
        "sections": (
            "<div>{}</div>",
            "<section><div>{}</div><p>Back to top</section>",
            True,
        ),
        "rows": ("<table>{}</table>", "<tr><td>Step<td>{}", True),
    }
    text_gen, pages = RandomTextGenerator(4), []
    for host, (container_html, item_html, is_content) in trailing_blocks.items():
        for n in range(12):
            title = text_gen(5)
            body = text_gen(80)
            items = [text_gen(30) for _ in range(n % 4)]
            trailing_html = container_html.format("".join(map(item_html.format, items)))
            html = f"<article><h1>{title}</h1><p>{body}</p>{trailing_html}</article>"
            text = " ".join([title, body, *(items if is_content else [])])
            pages.append((len(pages), f"https://{host}.test/{n}", html, text))
    pages_df = create_small_dataframe(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    result = extract_main_text(pages_df, infer_templates(pages_df))
    assert collect_sorted_rows(result, "url", "text") == sorted(
        (url, text) for _, url, _, text in pages
    )


def test_removes_dynamic_boilerplate_with_generated_class_names(spark):
    text_gen, pages = RandomTextGenerator(5), []

    def wrap_in_div(content: str) -> str:
        return (
            f"<div class='css-{text_gen.random.getrandbits(28):07x}7'>{content}</div>"
        )

    for n in range(60):
        title = text_gen(5)
        before = text_gen(60)
        after = text_gen(60)
        advert = wrap_in_div(f"<p>Advertisement<p>{text_gen(20)}")
        replies = "".join(wrap_in_div(text_gen(30)) for _ in range(n % 4))
        comments = wrap_in_div(f"<h3>Comments ({n % 4})</h3>{replies}")
        article = (
            f"<h1>{title}</h1><p>{before}</p>{advert}<p>{after}<p>Thanks for reading."
        )
        html = (
            wrap_in_div(text_gen(8))
            + wrap_in_div(article + comments)
            + wrap_in_div("The same small print. " * 80)
        )
        pages.append((n, f"https://styled.test/{n}", html, f"{title} {before} {after}"))
    pages_df = create_small_dataframe(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    result = extract_main_text(pages_df, infer_templates(pages_df))
    assert collect_sorted_rows(result, "page_id", "text") == [
        (n, text) for n, _, _, text in pages
    ]


def test_preserves_short_article_with_table_across_near_duplicate_pages(spark):
    text_gen, pages = RandomTextGenerator(7), []
    for layout in ("semantic", "opaque", "bare"):
        pages += make_site_pages(layout, 12)
        _, html, text = pages[-12]
        last_words = " ".join(text.split()[-10:])
        html = html.replace(
            last_words, f"{last_words}<table><tr><td>one<td>two</table>"
        )
        for n in range(6):
            variant_html = html.replace("</a>", f" {text_gen(3)}</a>", 1)
            pages.append(
                (f"https://{layout}.test/copy/{n}", variant_html, f"{text} one two")
            )
    pages_df = create_small_dataframe(
        spark, [(n, *page[:2]) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    result = extract_main_text(pages_df, infer_templates(pages_df))
    assert collect_sorted_rows(result, "url", "text") == sorted(
        (url, text) for url, _, text in pages
    )


def test_infers_separate_templates_for_rare_layouts_on_same_host(spark):
    pages = (
        make_site_pages("semantic", 150)
        + make_site_pages("opaque", 12)
        + make_site_pages("bare", 12)
    )
    rows = [
        (n, f"https://mixed.test/{n}", html) for n, (_, html, _) in enumerate(pages)
    ]
    pages_df = create_small_dataframe(spark, rows, PAGES_SCHEMA)
    result = extract_main_text(pages_df, infer_templates(pages_df))
    assert collect_sorted_rows(result, "page_id", "text") == [
        (n, page[2]) for n, page in enumerate(pages)
    ]


def test_handles_edge_case_pages(spark):
    _, html, text = make_site_pages("semantic", 1)[0]
    long_text = RandomTextGenerator(1)(100_000)
    cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, None, "just text", "just text"),
    ]
    cases += [(3, "http://deep.test/", "<div>" * 20_000 + long_text, long_text)] * 2
    cases += [(4 + n, f"http://copies.test/{n}", html, text) for n in range(6)]
    pages_df = create_small_dataframe(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    pages_df = with_conflicting_columns(pages_df, "host", "text", "template", "page")
    result = extract_main_text(pages_df, infer_templates(pages_df))
    expected = [(page_id, "host", text, len(text)) for page_id, _, _, text in cases]
    assert collect_sorted_rows(result, "page_id", "host", "text", "n_chars") == expected
    assert extract_main_text(
        pages_df.limit(0), infer_templates(pages_df.limit(0))
    ).isEmpty()


def test_extracts_exact_article_text_from_crawl(spark, medium_dir):
    def extract_article_text(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page["page_id"], extract_article_text(page["html"]))
        for page in read_table_rows(medium_dir, "pages")
    ]
    result = queries.page_main_texts(spark, medium_dir)
    assert collect_sorted_rows(result, "page_id", "text") == sorted(expected)
