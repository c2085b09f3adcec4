"""Each corpus operator against a plain version, a round trip, or held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import struct
import textwrap
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_similar
from rollcall.llm.html_blocks import page_blocks
from rollcall.llm.jaccard_join import join_similar
from rollcall.llm.language_id import choose_sample, predict_languages, train, train_on
from rollcall.llm.line_quality import clean_documents
from rollcall.llm.main_text import extract_main_text
from rollcall.llm.nearest import nearest_neighbours
from rollcall.llm.packing import pack_documents
from rollcall.llm.token_counts import count_tokens
from rollcall.llm.trie_codec import encode_texts
from rollcall.llm.url_rules import build_cascade, in_cascade, judge_urls
from rollcall.llm.vocabulary import tokenizer_path
from rollcall.llm.web_archive import find_captures, read_captures, write_archive

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Prose with near and exact copies, and odd texts."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefghiéß", k=draw.randint(1, 8))) for _ in range(300)]
    made: list[str | None] = []
    for _ in range(30):
        words = draw.choices(vocabulary, k=draw.choice([1, 3, 8, 40, 300]))
        made.append(" ".join(words))
        for _ in range(draw.randint(0, 4)):
            copy = list(words)
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            made.append(" ".join(copy) + draw.choice(["", ".", "\nOne more line."]))
    odd = [None, "", " ", "\n\n", "a", "A a  a\t<|endoftext|>\x1c it's", "don't  \n x", "ab " * 4000, "Σίσυφος İ 漢字 x́"]
    return [*made, *odd, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names operators also use."""
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, length int")


def test_token_counts_match_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for row in count_tokens(docs).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 1024)


def test_encoding_matches_the_library_both_ways(docs, texts):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for row in encode_texts(docs).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_keeps_every_token_once(docs, texts):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in pack_documents(docs).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        found = sorted(pieces[doc_id], key=lambda row: row.piece)
        assert [row.length for row in found[1:]] == [2048] * (-(-len(ids) // 2048) - 1)
        assert sum(row.length for row in found) == len(ids)
        for row in found:
            part = ids[row.start : row.start + row.length]
            assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    total = 0
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda row: row.offset):
            assert row.offset == end
            end += row.length
        assert end <= 2048
        total += end
    assert len(sequences) <= -(-total // 2048) + 1


def test_similar_documents_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower() if (text or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    rows = join_similar(docs).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {
        i: (len(sets[i]), group[i]) for i in range(len(sets))
    }


def test_quality_counts_match_plain_ones(docs, texts):
    for row in clean_documents(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_drops_menus_and_keeps_prose(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=7))
    prose = "\n".join(" ".join(word() for _ in range(9)) + "." for _ in range(12))
    menu = "\n".join(f"Home{i} | Shop{i} | News{i} | About{i} | Login{i}" for i in range(20))
    rows = [(1, prose + "\nAll rights reserved."), (2, menu)]
    found = {row.doc_id: row for row in clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].clean_text == prose
    assert not found[2].kept and not found[2].base_failed


def test_a_notice_fails_as_a_line_of_its_own_only(spark):
    paragraph = "The library was released under the MIT License after " + " ".join(f"word{i}" for i in range(400)) + "."
    text = f"Released under the MIT License.\n{paragraph}\nAll rights reserved."
    row = clean_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.kept and row.clean_text == paragraph


def test_quality_keeps_prose_with_quotes_and_middle_dots(spark):
    filler = [" ".join(f"mot{i}" for i in range(start, start + 60)) for start in (0, 100, 200)]
    lines = [
        f"Elle dit «oui», puis «non», enfin «peut-être» {filler[0]}.",
        f"Er sagte ›ja‹, dann »nein« und »vielleicht« und »nie« {filler[1]}.",
        "La col·lecció del col·legi és intel·ligent.",
        f"One • two • three • {filler[2]}.",
    ]
    menu = "Home · Shop · News · About."
    row = clean_documents(spark.createDataFrame([(1, "\n".join([*lines, menu]))], "doc_id long, text string")).first()
    assert row.kept and row.clean_text == "\n".join(lines)


def test_quality_keeps_wrapped_and_long_lines_of_any_script(spark):
    draw = random.Random(4)
    words = lambda letters, n: ["".join(draw.choices(letters, k=6)) for _ in range(n)]
    wrapped = lambda letters, width: textwrap.fill(" ".join(words(letters, 90)), width)
    texts = [
        wrapped("abcdefgh", 72) + ".",
        wrapped("abcdefgh", 40),
        wrapped("कखगघचछज", 60) + "।",
        "\n".join(" ".join(words("कखगघचछज", 5)) + "।" for _ in range(15)),
        "\n".join(" ".join(words("ابتثجحخ", 5)) + "۔" for _ in range(15)),
        " ".join(words("abcdefgh", 70)) + " someone@example.com",
    ]
    menu = "\n".join(" ".join(words("abcdefgh", 3)).title() for _ in range(30))
    rows = [*enumerate(f"A Heading\n{text}" for text in texts), (-1, menu)]
    found = {row.doc_id: row for row in clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        assert found[i].kept and found[i].clean_text == text
    assert not found[-1].kept and not found[-1].base_failed


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]
    cases = {
        None: ("", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "http://A.NET": ("a.net", "", None, "allow"),
        "http://a.net/?q": ("a.net", "/", "net/", "block"),
        "x://b.example.NET/en/1#/": ("b.example.net", "/en/1", "example.net/en/", "allow"),
        "x://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "x://example.com/de/?a": ("example.com", "/de/", "example.com/de/", "block"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {row.page_id: tuple(row)[1:] for row in judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))


def test_a_cascade_tells_listed_keys_apart(spark):
    """Small filters, so that several levels are needed."""
    keys = spark.range(0, 3000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where(F.xxhash64("key") % 3 == 0)
    cascade = build_cascade(keys, listed, max_words=128)
    found = {row.key for row in keys.where(in_cascade(F.col("key"), cascade)).collect()}
    assert len(cascade) > 2 and found == {row.key for row in listed.collect()}
    assert judge_urls(keys.limit(0).select(F.lit(1).alias("page_id"), F.col("key").alias("url")), [("block", "net/")]).count() == 0


def test_archive_round_trip(spark, out_dir):
    long = "<p>" + "same text " * 30
    pages = [(5, "http://b.example.org/x", long), (3, "http://a.example.org/", long), (4, None, None), (6, "http://a.example.org/", "é"), (7, "u", "é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archive(table, out_dir, block_lines=2)
    found = {row.page_id: row for row in read_captures(find_captures(spark, out_dir, table), out_dir).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id == 5
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)


def test_neighbours_have_high_recall(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(700, 16))
    vectors[100:160] = vectors[100]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for row in nearest_neighbours(table, table.vec_id % 20 == 0, shard_rows=300).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    assert sorted(found) == list(range(0, 700, 20))
    hits = 0
    for query, near in found.items():
        products = (vectors * vectors[query]).sum(axis=1)
        exact = [i for i in np.lexsort((np.arange(700), -products)) if i != query][:20]
        assert len(near) == 20
        hits += len(set(near) & set(exact))
    assert hits >= 0.9 * 20 * len(found)


def test_languages_of_held_out_documents(spark, mid_dir):
    rows = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "text", "lang").collect()
    learned, held_out = [r for r in rows if r.doc_id % 3], [r for r in rows if not r.doc_id % 3]
    model = train([r.text for r in learned], [r.lang for r in learned])
    table = spark.createDataFrame([*((r.doc_id, r.text) for r in held_out), (-1, None), (-2, "12 ½ ² !")], "doc_id long, text string")
    found = {row.doc_id: row for row in predict_languages(table, model).collect()}
    assert found[-1].lang_pred == found[-2].lang_pred == "und"
    assert np.mean([found[r.doc_id].lang_pred == r.lang for r in held_out]) > 0.97


def test_main_text_of_a_page(spark):
    page = (
        '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div><main><h1>Big  title</h1>'
        "<p>First &amp; <b>best</b><br>paragraph of the article here.<p>Second one.</main>"
        '<section id="comments"><p>I do not agree with this at all.</p></section><footer>&copy; someone</footer>'
    )
    table = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {row.page_id: row for row in extract_main_text(table).collect()}
    assert found[1].text == "Big title\nFirst & best paragraph of the article here.\nSecond one."
    assert found[2].text == found[3].text == "" and found[2].n_chars == 0


def test_self_closed_tags_and_pictures_keep_the_text_around_them():
    page = (
        '<article><svg class="icon"/><script src="x.js"/><a name="top"/><p>One <img src="a.png"> long<wbr>word '
        '<svg><g><path d="M0"/><circle r="1"></circle></g></svg>and more.</p><p>Two <svg><path d="M0"><p>Three</article>Four'
    )
    blocks = page_blocks(page)
    assert [block.text for block in blocks] == ["One longword and more.", "Two", "Three", "Four"]
    assert not any(block.linked for block in blocks)


def test_rare_languages_are_learned(spark):
    draw = random.Random(5)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(20))
    rows = [*((i, text("abcdefg"), "common") for i in range(3000)), *((i, text("uvwxyz"), "rare") for i in range(3000, 3003))]
    model = train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True), "text", "lang", "doc_id", 60)
    table = spark.createDataFrame([(1, text("abcdefg")), (2, text("uvwxyz"))], "doc_id long, text string")
    assert {row.doc_id: row.lang_pred for row in predict_languages(table, model).collect()} == {1: "common", 2: "rare"}


def test_only_chosen_texts_are_learned_from(spark):
    rows = [(i // 2, f"text {i}", "rare" if i > 190 else "common") for i in range(200)]
    labelled = spark.createDataFrame(rows, "id long, text string, lang string").withColumn("_at", F.xxhash64("id"))
    chosen = choose_sample(labelled, 60)
    assert len(chosen) <= 90 and labelled.where(F.col("_at").isin(chosen) & (F.col("lang") == "rare")).count()
    assert train_on(labelled.limit(0), F.lit(True), "text", "lang", "id").languages == []


def test_captures_of_a_shared_url_are_returned_block_by_block(spark, out_dir):
    pages = spark.createDataFrame([(i, None if i % 3 else f"http://a.example.org/{i}", "x") for i in range(90)], "page_id long, url string, html string")
    write_archive(pages, out_dir, block_lines=5)
    sizes = lambda frames: (pd.DataFrame({"page_id": [len(frame)]}) for frame in frames)
    found = find_captures(spark, out_dir, pages)
    assert sorted(row.page_id for row in found.collect()) == list(range(90))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = find_captures(spark, out_dir, pages.where("url is null")).mapInPandas(sizes, "page_id long").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) > 1 and sum(row.page_id for row in tasks) == 60


def test_one_of_similar_is_kept_by_row(spark):
    draw = random.Random(6)
    text = lambda: [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(80))]
    (a,), (b,), (c,), (d,) = text(), text(), text(), text()
    rows = [(None, a), (None, b), (None, b), (1, c), (2, d), (2, c + " end"), (None, d + " end"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in keep_one_of_similar(spark, docs, "").collect()]
    assert collections.Counter(kept) == collections.Counter([(None, a), (None, b), (1, c), (2, d), (3, None)])


def test_repeated_queries_find_each_neighbour_once(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 8)).tolist()
    once = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    twice = once.union(once.where("vec_id = 0"))
    found = [sorted(map(tuple, nearest_neighbours(table, table.vec_id == 0).collect())) for table in (once, twice)]
    assert len(found[0]) == 20 and found[0] == found[1]


@pytest.mark.parametrize("operator", [count_tokens, encode_texts, pack_documents, join_similar, clean_documents])
def test_empty_tables_give_no_rows(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_captures_are_found_in_several_index_files(spark, out_dir):
    urls = [f"http://{host}.example.org/{i % 40}" for i in range(120) for host in "abc"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, html string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_archive(pages, out_dir, block_lines=7)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert spark.read.parquet(f"{out_dir}/directory").count() > 1
    asked = ["http://a.example.org/0", "http://c.example.org/39", "http://b.example.org/7", "http://b.example.org/no"]
    found = find_captures(spark, out_dir, spark.createDataFrame([(url,) for url in asked], "url string"))
    assert sorted(row.page_id for row in found.collect()) == [i for i, url in enumerate(urls) if url in asked]
