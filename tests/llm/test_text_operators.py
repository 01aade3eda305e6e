"""The corpus operators against plain versions of what they compute, on made-up texts with odd rows."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedloom.llm import (
    arrays,
    byte_bpe,
    decontaminate,
    jaccard_join,
    language_model,
    line_dedup,
    page_text,
    quality,
    repeated_bytes,
    suffix_array,
    token_files,
    url_filter,
)

SCHEMA = "doc_id long, text string, version string, n long"


def made_up_texts():
    """Copies, near copies, shared lines, white space only, empty and null texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts = [None, "", " \n\t", "one two", "One two", "x" * 300, "x" * 300]
    for k in range(40):
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 30))) for _ in range(rng.randint(1, 8))]
        texts.append("\n".join(lines))
        if k % 4 == 0:
            texts.append(texts[-1])
        if k % 4 == 1:
            texts.append(texts[-1] + " added")
        if k % 4 == 2:
            texts.append(texts[-1] + "\n" + passage)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "v", k) for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_repeated_windows_of_lines_go(docs):
    seen, want = set(), {}
    for k, text in enumerate(made_up_texts()):
        lines = (text or "").split("\n")
        worded = [i for i, line in enumerate(lines) if line.strip(" \t\n\r\v\f")]
        gone = set()
        for a, b, c in zip(worded, worded[1:], worded[2:]):
            key = lines[a], lines[b], lines[c]
            if key in seen:
                gone |= set(range(a, c + 1))
            seen.add(key)
        want[k] = text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines_removed"]
    assert {k: row.text for k, row in by_id(found).items()} == want


def test_components_equal_brute_force(docs):
    sets = []
    for text in made_up_texts():
        words = (text or "").lower().encode().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(jaccard_join.similarity_components(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), root[k]) for k in range(len(sets))}


def test_near_copies_share_few_segments(spark):
    rng = random.Random(3)
    words = [str(rng.randrange(10**6)) for _ in range(900)]  # made-up texts: one, and two that differ from it in a word each
    texts = [" ".join(words), " ".join(["new", *words[1:]]), " ".join([*words[:-1], "new"])]
    found = jaccard_join.candidates(spark.createDataFrame([(k, x, "v", 1) for k, x in enumerate(texts)], SCHEMA)).collect()
    members = {}
    for row in found:
        members.setdefault(row.segment, set()).add(row.node)
    assert len(set(map(frozenset, members.values()))) == len(members) <= 4
    assert all(len(sets) > 1 for sets in members.values()) and len(set().union(*members.values())) == 3


def test_sets_that_share_many_segments_meet_in_one(spark):
    rng = random.Random(11)
    lists = {node: set(rng.sample(range(-60, 60), 100)) for node in range(6)} | {6: {-60, 1}, 7: {1, 500}, 8: {900}}
    listed = spark.createDataFrame([(s, node) for node, own in lists.items() for s in own], "segment long, node long")
    rows = listed.join(jaccard_join.meeting_places(listed), "node")
    other = rows.select(F.col("segment").alias("_segment"), F.struct("node", *jaccard_join.PLACES).alias("other"))
    met = Counter((r.a, r.b) for r in rows.join(other, F.expr("segment = _segment and node < other.node") & jaccard_join.meet_here("other")).selectExpr("node as a", "other.node as b").collect())
    assert set(met) == {(a, b) for a in lists for b in lists if a < b and lists[a] & lists[b]}
    assert all(met[a, b] == 1 for a in range(6) for b in range(a + 1, 6))


@pytest.mark.parametrize("together", [5000, 1])
def test_repeated_bytes_equal_brute_force(docs, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
    seen, want = set(), {}
    for k, text in enumerate(made_up_texts()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        want[k] = (len(raw), sum(gone), sum(bool(x) for x in bytes(gone).split(b"\0")), bytes(b for b, g in zip(raw, gone) if not g))
    found = by_id(repeated_bytes.remove_repeated_bytes(docs))
    assert {k: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for k, r in found.items()} == want


def test_contexts_are_dealt_out_evenly(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(4000)) for _ in range(50)]  # made-up texts
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("id", "id as version", "text")
    sizes = Counter()
    for row in repeated_bytes.send(docs, 20).collect():
        sizes[row.part] += len(row.strings)
    assert len(sizes) == 20 and max(sizes.values()) < 2 * sum(sizes.values()) / 20


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choice(rng.choice([b"ab", b"a", b"abcde"])) for _ in range(rng.randint(0, 60))) + b"\0"
        order = suffix_array.suffix_array(np.frombuffer(text, np.uint8)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_benchmark_items_are_found(spark, docs):
    item = "the quick brown fox jumps over the lazy dog near a quiet river bank"
    texts = [(1000, f"before. {item.upper()}!\nafter this", "v", 1), (1001, "the quick brown fox jumps high", "v", 1)]
    items = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id long, text string")
    found = decontaminate.find_items(docs.union(spark.createDataFrame(texts, SCHEMA)), items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.similarity) for r in found] == [(1000, 5, 1, 1.0)]


def test_quality_model_tells_held_out_rows_apart(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(80))
    rows = [(k, good() if k % 3 else good().replace(" ", "$$ | "), "v", k) for k in range(300)]
    frame = spark.createDataFrame([*rows, (998, None, "v", 0), (999, "", "v", 0)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = by_id(quality.score(frame, quality.train(frame, labels)).select("doc_id", "quality.*"))
    assert all(found[k].kept == (k % 3 > 0) for k in range(150, 300))
    assert found[998].base_failed and found[999].n_words == 0


def test_training_gives_the_memory_of_its_sample_back(spark, monkeypatch):
    held, before = [], pa.total_allocated_bytes()
    monkeypatch.setattr(quality, "release_memory", lambda: held.append(pa.total_allocated_bytes()))
    docs = spark.createDataFrame([(k, f"made up text number {k} " * 20) for k in range(40)], "doc_id long, text string")
    quality.train(docs, docs.selectExpr("doc_id", "doc_id % 2 as quality"))
    assert held and held[-1] <= before


def test_language_model_counts_and_prefers_seen_pairs(spark):
    texts = ["a b a c", "a b", "b c a b", None]
    model = language_model.train(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").select("text"))
    assert model.totals["tokens"] == 14 and model.totals["words"] == 4
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(["a", "a a", "a b", "a c", "a zz"])], "doc_id long, text string")
    rows = by_id(language_model.score(frame, model).select("doc_id", "lm.*"))
    assert rows[4].n_known == 2 and rows[0].n_tokens == 2
    assert all(r.score < 0 for r in rows.values()) and rows[2].score > rows[4].score


def plain_probabilities(texts, model):
    """Kneser-Ney probabilities from counts in dictionaries, with the model's discounts."""
    t, order = model.totals, model.order
    counts = [Counter() for _ in range(order + 1)]
    rows = [["<s>", *(text or "").split(), "</s>"] for text in texts]
    for row in rows:
        for i in range(1, len(row)):
            for k in range(1, order + 1):
                if i - k + 1 >= 0:
                    counts[k][tuple(row[i - k + 1 : i + 1])] += 1
    for k in range(1, order):
        before = Counter(gram[1:] for gram in counts[k + 1])
        counts[k] = Counter({gram: n if gram[0] == "<s>" else before[gram] for gram, n in counts[k].items()})
    taken = lambda n, kind: t[f"{kind}_d{min(n, 3)}"] if n else 0

    def probability(history, word):
        if not history:
            left = sum(taken(n, "histories") for n in counts[1].values()) / (len(counts[1]) + 1)
            n = counts[1][(word,)]
            return (max(n - taken(n, "histories"), 0) + left) / sum(counts[1].values())
        kind, lower = f"gram{len(history) + 1}", probability(history[1:], word)
        follow = [n for gram, n in counts[len(history) + 1].items() if gram[:-1] == history]
        if not follow:
            return lower
        n = counts[len(history) + 1][(*history, word)]
        return (max(n - taken(n, kind), 0) + sum(taken(n, kind) for n in follow) * lower) / sum(follow)

    return probability


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_plain_counts_of_each_order(spark, order):
    rng = random.Random(3)
    texts = [None, "a", *[" ".join(rng.choice("aaabbcde") for _ in range(rng.randint(1, 12))) for _ in range(60)]]
    frame = spark.createDataFrame(list(enumerate([*texts, "a zz b a c", "zz"])), "doc_id long, text string")
    model = language_model.train(frame.where(f"doc_id < {len(texts)}"), order=order)
    probability = plain_probabilities(texts, model)
    assert sum(probability(("a", "b", "a")[1 - order :], word) for word in [*"abcde", "</s>", "zz"]) == pytest.approx(1)
    for row in language_model.score(frame, model).collect():
        words = ["<s>", *(row.text or "").split(), "</s>"]
        want = sum(np.log10(probability(tuple(words[max(i - order + 1, 0) : i]), words[i])) for i in range(1, len(words)))
        assert row.lm.score == pytest.approx(want)


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_is_the_same_over_many_ranges(spark, monkeypatch, order):
    rng = random.Random(5)
    texts = [None, *[" ".join(rng.choice("aaaaaabbcdefghij") for _ in range(rng.randint(1, 30))) for _ in range(80)]]
    frame = spark.createDataFrame(list(enumerate([*texts, "a zz b a c", "zz zz"])), "doc_id long, text string")
    one = language_model.train(frame.where("doc_id < 70"), order=order)
    monkeypatch.setattr(arrays, "RANGE", 100)
    monkeypatch.setattr(language_model, "OFTEN", 30)
    many = language_model.train(frame.where("doc_id < 70"), order=order)
    assert many.parts > 5 and len(many.often) > 5 and many.totals == one.totals
    found = [by_id(language_model.score(frame, model).select("doc_id", "lm.*")) for model in (one, many)]
    assert all(found[1][k].score == pytest.approx(row.score) and found[1][k][:4] == row[:4] for k, row in found[0].items())


def test_language_model_uses_two_words_of_context(spark):
    texts = ["x a b", "y a c"] * 5
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    found = language_model.score(spark.createDataFrame([("x a b",), ("x a c",)], "text string"), model).collect()
    assert found[0].lm.score > found[1].lm.score + 0.5


def test_items_with_other_words_at_their_ends_are_found(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [[word() for _ in range(22)] for _ in range(600)]
    # 16 of 18 five-word runs stay, which is a similarity of 0.8
    texts = [" ".join([word(), *words[1:-1], word()]) for words in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_items(docs, known).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(600)]


def test_byte_bpe_joins_halves_exactly():
    bpe = byte_bpe.ByteBpe(byte_bpe.vocabulary(byte_bpe.RANKS), leaf=8)
    rng = random.Random(4)
    for _ in range(300):
        letters = rng.choice(["ab ", "aaaa", "the 's 12!?\n  \t", "éß 日本😀", "  "])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 200)))
        ids = bpe.encode(text).tolist()
        assert ids == bpe.base.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_large_batches_of_texts_are_encoded_in_parts():
    bpe = byte_bpe.ByteBpe(byte_bpe.vocabulary(byte_bpe.RANKS))
    texts = [None, *(f"text {k}" for k in range(2 * byte_bpe.ROWS))]
    parts = list(byte_bpe.encoded(iter([pa.array(texts)]), bpe))
    assert [len(x) for x in parts] == [byte_bpe.ROWS, byte_bpe.ROWS, 1]
    assert pa.concat_arrays(parts).to_pylist() == [bpe.encode(x or "").tolist() for x in texts]


def test_letters_and_the_marks_after_them_are_remembered_separately():
    tokenizer = byte_bpe.vocabulary(token_files.TOKENIZER)
    words = token_files.Words(tokenizer, 1)
    # made up: accents that combine, capitals with odd small forms, digits, contractions, a special token's text
    texts = pa.array(["Éa,!! éa éA. ÉA it's IT'S! İ! e\u0301!! a=\u0338 a1, ½. K \u212a <|endoftext|>x x<|endoftext|>", "", " \n", "éa"])
    found = words.encode(texts).to_pylist()
    assert found == [[i for word in text.as_py().split() for i in words.tokenizer.encode(word, add_special_tokens=False).ids] + [1] for text in texts]
    assert {"éa", ",!!", "."} <= set(words.known) and not {"Éa,!!", "éA.", "ÉA"} & set(words.known)


def test_token_files_round_trip(docs, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(byte_bpe.vocabulary(token_files.TOKENIZER))
    folder = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs, folder)
    start = 0
    found = by_id(token_files.with_starts(token_files.read_token_files(docs.sparkSession, folder)))
    for k, text in enumerate(made_up_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[k].start, found[k].n_tokens, found[k].ids) == (start, len(ids), ids)
        start += len(ids)


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame(
        [("Bad.example", True, "2024-02-01"), ("bad.example", False, "2024-06-01"), ("ok.bad.example", False, "2024-01-01"), (None, True, "2024-01-01")],
        "name string, blocked boolean, listed_at string",
    )
    captures = spark.createDataFrame(
        [(1, "http://www.bad.example/x", "2024-01-31"), (2, "http://www.bad.example/x", "2024-02-01"), (3, "https://u@BAD.example:80", "2024-07-01"),
         (4, "http://ok.bad.example/", "2024-03-01"), (5, None, "2024-03-01"), (6, "http://bad.example", None), (2, "http://www.bad.example/x", "2024-02-01")],
        "page_id long, url string, fetched_at string",
    )
    found = url_filter.filter_captures(captures, entries).collect()
    assert sorted((r.page_id, r.blocked) for r in found) == [(1, False), (2, True), (2, True), (3, False), (4, False), (5, False), (6, False)]


def test_main_text_leaves_out_what_surrounds_it():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class='ad'>Buy now, it is cheap.</div><article><h1>A &amp; B</h1><p>First  line,<br>still the first.<p>Second <b>bold</b> one."
        "</article><div class='comments'><p>I was here, too.</p></div><footer>&copy; us</footer></body></html>"
    )
    assert page_text.main_text(page) == "A & B\nFirst line, still the first.\nSecond bold one."
    assert page_text.main_text("") == ""


@pytest.mark.parametrize("outer", ["article", "div"])
def test_main_text_keeps_short_parts_beside_long_paragraphs(outer):
    paragraphs = [f"Made-up paragraph {k}, " + "with some words, and more. " * 15 for k in range(8)]
    parts = [
        ("<div><h2>{}</h2></div>", "Wrapped heading"),
        ("<ul><li>{}</li></ul>", "One item"),
        ("<table><caption>{}</caption></table>", "Sizes"),
        ("<table><tr><td>{}</td></tr></table>", "12"),
        ("<figure><img src='x.png'><figcaption>{}</figcaption></figure>", "A caption"),
    ]
    body = "".join(f"<p>{p}</p>" for p in paragraphs[:4]) + "".join(tag.format(text) for tag, text in parts)
    body += f"<div>{''.join(f'<p>{p}</p>' for p in paragraphs[4:])}</div>"
    page = f"<body><div><a href='/'>Home</a> <a href='/all'>All pages</a></div><{outer}><div><h1>Title</h1></div><div>{body}</div></{outer}><div>(c) us</div></body>"
    want = ["Title", *paragraphs[:4], *[text for _, text in parts], *paragraphs[4:]]
    assert page_text.main_text(page) == "\n".join(" ".join(text.split()) for text in want)


@pytest.mark.parametrize(
    "wrapper",
    [
        "<div class='site has-sidebar'>{}</div>",
        "<div class='content no-sidebar'>{}</div>",
        "<div class='post share-enabled'>{}</div>",
        "<div class='sidebar-left'>{}</div>",
        "<form id='search'>{}</form>",
    ],
)
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_main_text_of_pages_in_a_wrapper_with_a_layout_name(wrapper, inner):
    article = f"<{inner}><header><h1 id='search'>Title</h1></header><p>Some made-up text, long enough.</p><p>And more of it, too.</p></{inner}>"
    comments = "<div class='comments'><article><p>" + "I was here, and it was nice. " * 20 + "</p></article></div>"
    beside = "<div class='sidebar'><p>Read this, too.</p></div>"
    page = f"<html><head><title>T</title><body>{wrapper.format(article + beside + comments)}<div>(c) us</div>"
    assert page_text.main_text(page) == "Title\nSome made-up text, long enough.\nAnd more of it, too."


def test_pipeline_removes_texts_not_ids(spark, scratch):
    rng = random.Random(5)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60))
    first, clean, other, item, nameless = (text() for _ in range(5))
    rows = [(1, first), (2, first), (2, clean), (3, other), (3, other), (4, item), (4, clean[::-1]), (None, nameless), (None, nameless)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    left = {(1, first), (2, clean), (3, other), (4, item), (4, clean[::-1]), (None, nameless)}
    found = [tuple(row) for row in unique.collect()]
    assert len(found) == len(left) and set(found) == left
    found = [tuple(row) for row in corpus_pipeline.drop_benchmark_copies(spark, docs, scratch).collect()]
    assert len(found) == len(rows) - 1 and (4, item) not in found


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert jaccard_join.similarity_components(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert decontaminate.find_items(none, items).count() == 0
    assert language_model.score(none, language_model.train(none)).count() == 0
    assert quality.score(none, quality.train(none, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
