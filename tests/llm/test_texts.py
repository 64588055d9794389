"""Operators that look at one document or page at a time."""

from __future__ import annotations

import os
import random
import re
import time

import pytest

import corpus_pipeline
from lojastar.llm import bpe, html_text, language_id, licenses, secrets

# Made up for the tests: none of these credentials exists.
CREDENTIALS = [
    "password=abc123 Token: 'ABCDEF123' api_key = short",
    "secret=token: abcdefgh AKIA" + "Q7" * 8 + " é " + "0123456789abcdef" * 2,
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1" * 18,
]


def test_encoding_matches_the_public_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    texts[905] = "a<|endoftext|>b 's  \n\n x"
    frame = docs.sparkSession.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for row in bpe.decode(bpe.encode(frame, path), path).collect():
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.text == texts[row.doc_id]


def test_page_text_keeps_the_article_only():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href=x>Menu</a></ul></nav>
    <article><h1>Title</h1><p><b>One&amp;two<br><p>Short.<div class="comments"><p>a reader's view</div>
    <form>name</form><p>Last   line &lt;3</article><aside>side</aside><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Title\nOne&two\nShort.\nLast line <3"
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_page_without_article_needs_the_block_rules():
    prose = "This is the story of a river that was as old as the hills and of all who lived by it. " * 2
    page = f"""<body><div><a href=1>Home</a> <a href=2>News</a></div><div>{prose}</div><div>Oh!</div>
    <div>{prose}</div><div><a href=3>More stories</a></div><div>Imprint</div>"""
    assert html_text.main_text(page) == f"{prose.strip()}\nOh!\n{prose.strip()}"


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<div>", "<b>", "", "<noscript><p>No script</p><body><p>"])
def test_head_without_end_tag_hides_no_text(start):
    page = f"<html><head><meta charset=utf-8><title>t</title><noscript><p>Turn it on</p></noscript>{start}"
    assert html_text.main_text(f"{page}<article><p>The story.</article>") == "The story."
    prose = "This is the story of a river that was as old as the hills and of all who lived by it. " * 2
    assert html_text.main_text(page + prose) == prose.strip()


@pytest.mark.parametrize(
    "start",
    [
        '<div class="content no-sidebar"><article>',
        '<article class="post comments-open">',
        '<article class="post comments">',
        '<div class="sidebar"><div id="search"><main>',
        '<main class="widget"><div class="sidebar"><article>',
        '<div class="content no-sidebar">',
    ],
)
def test_names_of_wrappers_do_not_drop_what_they_enclose(start):
    prose = "This is the story of a river that was as old as the hills and of all who lived by it. " * 2
    page = f"""<body><div class="menu">Menu</div>{start}<p>{prose}</p><div class="share ad-slot">Buy</div>
    <div class="comment">A reader's view</div><p>{prose}</p>"""
    assert html_text.main_text(page) == f"{prose.strip()}\n{prose.strip()}"


def test_comments_after_the_article_stay_out():
    page = """<main><article>The story.</article><section class="comments"><article>A reader's view</article>
    </section></main><div class="sidebar"><article>Another story</article></div>"""
    assert html_text.main_text(page) == "The story."


@pytest.mark.parametrize(
    "prose",
    [
        "Старая река течёт мимо города, где люди каждое утро ловят рыбу и продают её на рынке. " * 3,
        "古老的河流从城市旁边流过，人们每天早晨在那里捕鱼，然后拿到市场上去卖。",
        "Vanha joki virtaa kaupungin ohi, ja ihmiset kalastavat siellä joka aamu ennen töitä. " * 3,
    ],
)
def test_prose_without_listed_stop_words_is_kept(prose):
    english = "This is the story of a river that was as old as the hills and of all who lived by it. " * 2
    page = f"<body><div><a href=1>1</a> <a href=2>2</a></div><div>{prose}</div><div>2024</div><p>{prose}</p><div>©</div>"
    assert html_text.main_text(page) == f"{prose.strip()}\n2024\n{prose.strip()}"
    if prose[0] > "z":
        assert html_text.main_text(f"<p>{english * 3}<p>{prose}") == f"{(english * 3).strip()}\n{prose.strip()}"


@pytest.mark.parametrize("teasers", [1, 40])
def test_story_beside_teaser_articles_is_kept(teasers):
    prose = "This is the story of a river that was as old as the hills and of all who lived by it. " * 9
    cards = "<article><h3>A bridge</h3><p>Who built it?</p></article>" * teasers
    assert prose.strip() in html_text.main_text(f"<div><h1>River</h1><p>{prose}</p></div>{cards}").split("\n")
    page = f"<p>{prose[:170]}</p><article><p>{prose}</p></article>"
    assert html_text.main_text(page) == prose.strip()


def test_linked_titles_and_sources_belong_to_the_article():
    source = "On the ways of the river and of all who lived by it in the years of the great flood, as told by them " * 2
    page = f"""<article><div class="share">Share</div><h2><a href=1>Title</a></h2><div class="ad">Buy</div>
    <p>The story.</p><ul><li><a href=2>Source one</a><li><a href=3>Source two</a><li><a href=4>{source}</a></ul>
    <nav><a href=5>Next</a></nav></article><div><a href=6>More</a></div>"""
    assert html_text.main_text(page) == f"Title\nThe story.\nSource one\nSource two\n{source.strip()}"


def test_license_phrases_match_a_plain_search():
    text = "Under the MIT-License, apache license 2.0; GNU General\nPublic license. mit license é mit x license"
    found = licenses.automaton().scan(text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    expected = [
        (i, label)
        for i in range(len(words))
        for phrase, label in licenses.PHRASES.items()
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    assert sorted(found.places) == expected and found.n_words == len(words)


def test_license_text_is_found_without_its_name():
    label, text = licenses.TEMPLATES[1]
    (span,) = licenses.automaton().scan("intro words " + text.replace("merge", "join") + " more").spans
    assert (span.label, span.start) == (label, 2) and span.share > 0.9


def test_languages_are_told_apart(spark):
    texts = {
        "en": "the river and the stone were with them when they went over there again",
        "fr": "le fleuve et les pierres étaient avec eux quand ils sont allés là encore",
        "de": "der Fluss und die Steine waren bei ihnen als sie wieder dorthin gingen",
    }
    frame = spark.createDataFrame([(t, k) for k, t in texts.items()] * 3 + [(None, "en")], "text string, lang string")
    model = language_id.learn(frame)
    assert {k: model.predict(t.upper())[0] for k, t in texts.items()} == {k: k for k in texts}
    assert model.predict("12 ?") == model.predict(None) == ("und", 0.0, False)
    empty = language_id.learn(frame.limit(0))
    assert empty.predict("some text")[0] == "und"


def test_copies_do_not_displace_other_texts(spark):
    french = "le fleuve et les pierres étaient avec eux quand ils sont allés là encore"
    english = [f"the river and the stone were with them when they went over there {word}" for word in ("again", "once")]
    rows = [(text, "en") for text in english * 50] + [(french, "fr")]
    frame = spark.createDataFrame(rows, "text string, lang string")
    model, once = language_id.learn(frame, per_language=10), language_id.learn(frame.distinct(), per_language=10)
    assert model.predict(english[0])[0] == "en" and model.predict(french)[0] == "fr"
    assert (model.weights == once.weights).all()


def test_documents_without_any_label_stay(spark):
    texts = ["a plain text", "12 ?", "", None, "\n\nструя", "水"]
    rows = [(i, text, None, "a", len(text or "")) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.known_language(spark, frame, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert sorted(row.doc_id for row in kept.collect()) == [0, 4, 5]


def test_secrets_match_a_plain_search(spark):
    frame = spark.createDataFrame(list(enumerate([*CREDENTIALS, "", None])), "doc_id bigint, text string")
    found = {row.doc_id: {(s.start, s.end, s.kind) for s in row.spans} for row in secrets.scan_secrets(frame).collect()}
    for number, text in enumerate([*CREDENTIALS, "", ""]):
        assert found[number] == {
            (*match.span(), rule.kind)
            for rule in secrets.RULES
            for match in re.finditer(rule.pattern, text)
            if len(match[rule.group]) >= rule.shortest
        }
    assert {kind for spans in found.values() for _, _, kind in spans} >= {"assign", "access", "hex", "private_key"}


def test_trigram_queries_follow_from_the_patterns():
    assert secrets.trigram_query("[0-9a-f]{24,}") == set()
    assert secrets.trigram_query("abcd?x+") == {frozenset({frozenset({"abc"})})}
    assert secrets.trigram_query("(one|four)[0-9]") == {
        frozenset({frozenset({"one"}), frozenset({"fou", "our"})})
    }


def test_odd_and_empty_tables(docs):
    for operator in (bpe.token_digests, licenses.license_report, language_id.language_report, secrets.secret_report):
        assert operator(docs).count() == docs.count()
        assert operator(docs.limit(0)).count() == 0


PROSE = "This is the story of a river that was as old as the hills and of all who lived by it. " * 2


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<body><![foo[ x ]]><article><p>{PROSE}</article><![endif]--><![CDATA[", PROSE.strip()),
        (f"<article><p>{PROSE}</article><!-- the rest <p>{PROSE}", PROSE.strip()),
        (f"<body><form action=/page><div><p>{PROSE}</div><p>{PROSE}</form>", f"{PROSE.strip()}\n{PROSE.strip()}"),
        (f"<form><article><p>{PROSE}</p><form>Your name</form></article></form>", PROSE.strip()),
        (f"<article><p>{PROSE}<p hidden>{PROSE}<div style='Display : none'><p>{PROSE}</div></article>", PROSE.strip()),
    ],
)
def test_odd_pages_keep_their_text(page, text):
    assert html_text.main_text(page) == text


def test_random_markup_never_stops_the_parser():
    rng = random.Random(6)
    parts = ["<!", "<![", "<!--", "-->", "]]>", "<?", "<", "</", ">", "p", "a href=", "&#", "&amp", '"', "[x", " ", "é", "<form>"]
    for _ in range(20_000):
        assert isinstance(html_text.main_text("".join(rng.choices(parts, k=rng.randint(1, 30)))), str)


@pytest.mark.parametrize("part", ["<!--", "<![CDATA[", "<![x", "<form>", "<p hidden>"])
def test_time_grows_with_the_length_of_a_page(part):
    start = time.perf_counter()
    html_text.main_text(part * 60_000)
    assert time.perf_counter() - start < 20  # a search to the end for each part takes minutes


def test_pages_with_nulls_and_clashing_columns(spark):
    rows = [(1, "u", f"<p>{PROSE}", "x"), (None, None, None, None), (2, None, "", "x"), (1, "u", f"<p>{PROSE}", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = sorted(map(tuple, html_text.extract_main_text(pages).collect()), key=str)
    story = (1, "u", PROSE.strip(), len(PROSE.strip()))
    assert found == sorted([story, (None, None, "", 0), (2, None, "", 0), story], key=str)
    assert html_text.extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("parts", [1, 4])
def test_repeated_rows_have_the_same_secrets(spark, parts):
    text = CREDENTIALS[0]
    rows = [(1, text), (1, text), (1, f"{text} {text}"), (2, text), (None, text), (None, text)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts)
    found = secrets.scan_secrets(frame).collect()
    single = secrets.scan_secrets(frame.where("doc_id = 2")).first().spans
    assert len(found) == len(rows)
    assert sorted(len(row.spans) for row in found) == [len(single)] * 5 + [2 * len(single)]
    assert all(row.spans[: len(single)] == single for row in found)
