"""Tests for field extraction from stored responses. All HTML is synthetic, and some is malformed."""

import html
import re

from tastekin.functions import markup
from tastekin.operators import pages
from tastekin.plans import crawling, extraction
from tests.support import assert_same_rows, make_df, read_input

FILM_PAGE = """<html><head><script>s = '<i class="year">(2099)</i>'</script>
<!-- <i class="year">(2098)</i> --></head><body>
<i class="year badge">(2097)</i><I CLASS=year>(2019)</I><i class='year'>(2001)</i>
<i property="v:genre">Advert</i>
<div id="info">
<span><span>导演</span>: <span><a rel="v:directedBy">Ann &amp; Bo</a></span></span><br/>
<span><span>编剧</span>: <span><a>Cy</a> / <a>Di<b>ignored</b></a><b><a>too deep</a></b></span></span>
<span><span><a>too early</a></span><span>主演</span><span><a>Ed<a>Flo</span></span><br>
<span property="v:genre">Saga</span> / <span property="v:genre"> Fable</span><br>
<span>制片国家/地区:</span>&nbsp;Here / There\N{IDEOGRAPHIC SPACE}<br>
<span>语言:</span><br>not the language
<span>又名:</span> 1 < 2<!-- note --> not the alias<br>
<span property="v:runtime">99 min</span><span property="v:runtime">1 min</span>
</div><strong property="v:average">8.25</strong>
<span property="v:summary">short</span><span class="all hidden"> one<br>two <a>more</a></span>
<div class="tags-body"><a>x</a><p><a>too deep</a></div><p>unclosed"""


def extract_from_markup(spark, extractor, page_html):
    page_df = make_df(spark, [("collect", page_html)], "list_type string, html string")
    return [row.asDict() for row in extractor(page_df).drop("list_type").collect()]


def test_extracts_all_film_fields(spark):
    assert extract_from_markup(spark, pages.film_details, FILM_PAGE) == [
        {
            "year": 2019,
            "rate": 8.25,
            "runtime": "99 min",
            "language": None,
            "country_or_region": "Here / There",
            "aliases": "1 < 2",
            "directors": ["Ann & Bo"],
            "screenwriters": ["Cy", "Di"],
            "casts": ["Ed", "Flo"],
            "types": ["Saga", " Fable"],
            "tags": ["x"],
            "synopsis": [" one", "two "],
        }
    ]


def test_extracts_parseable_fields_from_malformed_html(spark):
    year_tag = "<i class=year>(2020)</i>"
    expected_years = {
        "": None,
        "<<<>>></></div>&#xZZ;\x00": None,
        "<i class=year>(soon)</i>": None,
        "<i class=year>2020</i>": None,
        f"<!-- never closed > {year_tag}": None,
        f"<script>{year_tag}": None,
        "<i class=year>(2020)": 2020,
        f"<![if x]><![odd]><![ {'>'} {year_tag}": 2020,
        f'{year_tag}<a href="cut off': 2020,
        f"{year_tag}&#{'9' * 5000};": 2020,
        f"&#{'9' * 5000};<a title='&#{'0' * 5000}65;'>{year_tag}": 2020,
        f"<i class=year>(&#{'0' * 5000}50;020)</i>": 2020,
        "<div>" * 5000 + year_tag: 2020,
    }
    pages_df = make_df(
        spark, [(page, page) for page in expected_years], "markup string, html string"
    )
    details = pages.film_details(pages_df).collect()

    assert {row.markup: row.year for row in details} == expected_years
    assert all(
        row.rate is None and row.casts == [] and row.synopsis == [] for row in details
    )


def test_selector_matching_is_linear_in_sibling_count(monkeypatch):
    def spy_matches(self, *args):
        calls.append(self)
        return original_matches(self, *args)

    original_matches = markup.Selector._matches
    calls = []
    monkeypatch.setattr(markup.Selector, "_matches", spy_matches)
    page = markup._ParsedPage(
        f"<div id=info><b>主演</b>{'<span><a>x</a></span>' * 20_000}</div>"
    )

    assert len(pages.FILM_FIELDS["casts"].values(page, page.elements)) == 20_000
    assert pages.FILM_FIELDS["screenwriters"].values(page, page.elements) == []
    assert len(calls) < 5 * len(page.elements)


def test_commenters_returns_first_two_links_with_href(spark):
    def make_comment(link):
        return (
            f"<div class=comment-item><h3><span class=comment-info>{link}</span></h3>"
        )

    duplicate_link = "<a href='a&amp;b'></a>"
    links = [
        "<a>gone</a>",
        "<b><a href=deep></a></b>",
        duplicate_link,
        duplicate_link,
        "<a href=c>",
    ]
    page_html = "<span class=comment-info><a href=outside></a></span>" + "".join(
        map(make_comment, links)
    )
    assert (
        extract_from_markup(spark, pages.commenters, page_html)
        == [{"user_url": "a&b"}] * 2
    )


def test_extracts_profile_fields(spark):
    page_html = """<div class="info box"><h1>Other</h1></div><i class="signature_display pl">no</i>
    <div class=info><h1> Kim &lt;3\xa0<i class="signature_display pl"> hi </i></h1></div>
    <div class=basic-info><img alt=none><IMG SRC='f?a=1&amp;b=2'>
    <div class=user-info><div><a>badge</a></div>in <a>Town </a>"""
    assert extract_from_markup(spark, pages.profiles, page_html) == [
        {
            "name": "Kim <3",
            "signature": " hi ",
            "userface": "f?a=1&b=2",
            "permanent_residence": "Town ",
        }
    ]


def test_unclosed_entry_does_not_use_score_of_next_entry(spark):
    page_html = """<ul><li id=list1 class=rating5-t><li id=list_2><ul><li><i class=rating4-t></i></ul>
    <li id=list1><i class=rating-none></i><i class=rating3-t></i></ul><div id=list></div>"""
    entries = [
        tuple(entry.values())
        for entry in extract_from_markup(spark, pages.list_entries, page_html)
    ]
    assert entries == [(0, "1", 0), (1, "_2", 4), (2, "1", 0), (3, "", 0)]


def test_listings_keep_malformed_elements_and_report_rejection_reasons(spark):
    valid_body = '{"data": [{"id": 7, "title": " \\u00e9", "url": "a\\/b", "cover": null}, 3, null]}'
    bodies = [valid_body, None, " ", '{"msg": "slow down"}', valid_body[:30]]
    rows = [(fetch_id, "u", body) for fetch_id, body in enumerate(bodies)]
    fetches = make_df(spark, rows, "fetch_id int, url string, body string")
    listings = pages.parse_listings(fetches)

    null_fields = (None,) * 4
    expected_films = [
        (0, 0, "7", " é", "a/b", None),
        (0, 1, *null_fields),
        (0, 2, *null_fields),
    ]
    assert_same_rows(pages.listed_films(listings), expected_films)
    expected_reasons = [
        (1, "empty_body"),
        (2, "empty_body"),
        (3, "no_data_array"),
        (4, "invalid_json"),
    ]
    assert_same_rows(
        pages.unusable_listings(listings).select("fetch_id", "reason"), expected_reasons
    )


def read_normalized_pages(data_dir, table):
    """Return the latest sample page for each URL, with tags normalized for regex matching."""

    def normalize_tag(tag):
        return re.sub(
            r"</?\w+| [\w-]+=", lambda m: m[0].lower(), re.sub("[\"']", "", tag[0])
        )

    fetches = sorted(read_input(data_dir, table), key=lambda fetch: fetch["fetch_id"])
    latest_pages = {
        fetch["url"]: fetch["html"] for fetch in fetches if fetch["html"] is not None
    }
    comment_or_script = re.compile(
        "<!--.*?-->|<script.*?</script>", re.IGNORECASE | re.DOTALL
    )
    return {
        url: re.sub("<[^>]*>", normalize_tag, comment_or_script.sub("", page))
        for url, page in latest_pages.items()
    }


def find(pattern, page):
    return [html.unescape(text) for text in re.findall(pattern, page)]


def first(pattern, page, convert=str):
    return next(map(convert, find(pattern, page)), None)


def test_sample_film_pages_match_regex_extraction(spark, small_data):
    def extract_link_texts(start_pattern, page):
        return find("<a [^>]*>([^<]+)", "".join(re.findall(f"{start_pattern}.*", page)))

    def extract_paragraphs(start_pattern, page):
        block = "".join(re.findall(f"(?s){start_pattern}>(.*?)(?:<a |</span>)", page))
        return [html.unescape(text) for text in re.split("<br ?/?>", block) if text]

    expected = [
        (
            url,
            first(r"class=year>.(\d{4}).<", page, int),
            first(r"v:average>([\d.]+)<", page, float),
            first("v:runtime>([^<]+)", page),
            *[
                first(f"{label}:</span>([^<]+)", page, str.strip)
                for label in ("语言", "地区", "又名")
            ],
            find("v:directedBy>([^<]+)", page),
            extract_link_texts(">编剧<", page),
            extract_link_texts(">主演<", page),
            find("v:genre>([^<]+)", "".join(re.findall("类型:.*", page))),
            extract_link_texts("tags-body", page),
            extract_paragraphs("all hidden", page)
            or extract_paragraphs("v:summary", page),
        )
        for url, page in read_normalized_pages(small_data, "movie_pages").items()
    ]
    assert_same_rows(extraction.extract_movie_details(spark, small_data), expected)


def test_sample_profiles_match_regex_extraction(spark, small_data):
    expected = [
        (
            url.split("/")[-2],
            first("class=info><h1>([^<]+)", page, str.strip),
            first("signature_display pl>([^<]+)", page),
            first("class=user-info>[^<]*<a [^>]*>([^<]+)", page),
            first(r"class=basic-info><img src=(\S+)", page),
        )
        for url, page in read_normalized_pages(small_data, "user_pages").items()
        if url.endswith("/")
    ]
    assert_same_rows(extraction.extract_profiles(spark, small_data), expected)


def test_sample_lists_match_regex_extraction(spark, small_data):
    pages_by_url = read_normalized_pages(small_data, "user_pages")
    expected_entries = []
    expected_pages = []
    for url, page in pages_by_url.items():
        if not (url_match := re.search(r"people/(.+)/(\w+)\?start=(\d+)", url)):
            continue
        user = url_match[1]
        list_type = url_match[2]
        start = int(url_match[3])
        for position, (film_id, entry_html) in enumerate(
            re.findall("id=list([^ >]*)(.*)", page)
        ):
            score = (
                (first(r"rating(\d)", entry_html, int) or 0)
                if list_type == "collect"
                else None
            )
            expected_entries.append(
                (url, position, user, list_type, start, film_id, score)
            )
        total_pages = first(r"data-total-page=(\d+)>", page, int) if start == 0 else 0
        for offset in range(0, 30 * (total_pages or 0), 30):
            page_url = f"{url[:-1]}{offset}"
            expected_pages.append(
                (
                    user,
                    list_type,
                    offset,
                    total_pages,
                    page_url,
                    page_url in pages_by_url,
                )
            )

    assert_same_rows(
        extraction.extract_list_entries(spark, small_data), expected_entries
    )
    assert_same_rows(crawling.plan_list_pages(spark, small_data), expected_pages)
