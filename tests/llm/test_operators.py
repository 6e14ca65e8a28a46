"""The text and vector operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import (
    decontamination,
    line_dedup,
    neighbours,
    packing,
    page_text,
    personal_data,
    quality,
    sharding,
    simhash,
    url_filter,
)
from tillroll.llm.components import connected_components

DOCS = "doc_id long, text string, source string, shard int, fingerprint string"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "o", "ir", "um")]


def text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and empty texts, a missing id, repeated rows, a long text, and columns that operators also add."""
    texts = {1: text(1, 200), 2: text(1, 200) + " end", 3: text(3, 50), 4: None, 5: "", 6: " \t\n", 7: text(7, 20000), 8: "a b"}
    rows = [(i, t, f"s{i % 2}" if i % 3 else None, 9, "x") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[2], (None, text(3, 50), "s1", 9, "x")], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(9)] + [(7, 7), (None, 3), (50, 49)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {100 + i: 100 for i in range(1, 9)} | {50: 49}


def test_tokens_equal_the_reference_tokenizer_and_pieces_fill_sequences(docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed_sequences(docs, packing.read_ranks(), length=64).collect()
    wanted = {
        (r.doc_id, tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0])) for r in docs.collect()
    }
    got: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.start)):
        if r.doc_id != 3:  # its row is repeated
            got.setdefault((r.doc_id, r.doc_tokens), []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert {(i, tuple(ids)) for (i, _), ids in got.items()} == {w for w in wanted if w[0] != 3}
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for pieces in sequences.values():
        ends = [0]
        for offset, size in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + size)
        assert ends[-1] <= 64
    assert packing.packed_sequences(no_docs, packing.read_ranks()).count() == 0
    blank = " " * 1_000_000
    odds = ["a  b", " a", "a \n b\t c", "a <|endoftext|> b", "  <|endoftext|>  it's<|endoftext", "é　x", "\x1c \x1f x"]
    odds += [f"a{blank}b", f"{blank}<|endoftext|>{blank}", f"x{blank[:20000]}\n\t{blank[:9999]}'s", "ab" * 100_000]
    encode = packing.encoder(packing.read_ranks())
    for odd in odds:
        assert encode(odd) == tokenizer.encode(odd, add_special_tokens=False).ids


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(0).integers(1, 101, 400)
    sequence, _ = packing.first_fit_decreasing(sizes, 100)
    room: list[int] = []
    for piece in np.argsort(-sizes, kind="stable"):
        at = next((i for i, free in enumerate(room) if free >= sizes[piece]), len(room))
        room[at : at + 1] = [(room[at] if at < len(room) else 100) - sizes[piece]]
        assert sequence[piece] == at


def test_simhash_groups_equal_brute_force(spark, docs, no_docs):
    base = text(5, 60).split()
    near = [(100 + i, " ".join([*base[:i], "changed", *base[i + 1 :]]), "s", 0, "") for i in range(0, 60, 2)]
    every = docs.unionByName(spark.createDataFrame(near, DOCS))
    rows = simhash.near_duplicate_groups(every, shingle_words=4, max_bits=12).collect()
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    ids = np.array([1 << 40 if r.doc_id is None else r.doc_id for r in rows])
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 12
    while True:
        lower = np.where(close, ids[None, :], 1 << 60).min(axis=1)
        if (lower == ids).all():
            break
        ids = lower
    assert [r.component_id for r in rows] == ids.tolist()
    assert {r.doc_id for r in rows if r.fingerprint == 0} == {4, 5, 6}
    kept = simhash.without_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {3, 4, 7, 8, None}
    assert simhash.near_duplicate_groups(no_docs, 4, 4).count() == 0


def test_fingerprint_uses_sparks_hash(spark):
    wanted = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    assert simhash.fingerprint(b" A b\n c", 4) == wanted % (1 << 64)


def test_shards_are_even_in_size_and_mixture(spark, docs, no_docs):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").alias("source"))
    found = sharding.stratified_shards(rows, "doc_id", "source", shards=7).toPandas()
    assert found.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s)))).all()
    assert set(found.groupby("shard").size()) == {142, 143}
    big = found[found.source == "big"].groupby("shard").size()
    assert big.max() - big.min() <= 2
    assert sorted(found.doc_id) == list(range(1000))
    assert sharding.stratified_shards(docs, "doc_id", "source", shards=3).count() == docs.count()
    assert sharding.stratified_shards(no_docs, "doc_id", "source", shards=3).count() == 0


def test_longest_rule_decides_and_distrust_flows_back(spark):
    rules = [url_filter.Rule("bad.io", "/", False), url_filter.Rule("ok.io", "/", True), url_filter.Rule("ok.io", "/x", False)]
    link = '<a href="http://{}/">x</a>'
    pages = [
        (1, "http://www.OK.io/x?y", ""),
        (2, "http://ok.io/y", link.format("friend.io")),
        (3, "http://bad.io/", None),
        (4, "http://farm.io/a", link.format("bad.io")),
        (5, "http://friend.io/a", ""),
        (6, None, ""),
        (7, "no scheme", ""),
        (8, "http://notok.io", ""),
        (9, "http://OK.io/y", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_pages(table, rules).collect()}
    assert found == {
        1: ("www.ok.io", "/x", "ok.io/x", "block"),
        2: ("ok.io", "/y", "ok.io/", "allow"),
        3: ("bad.io", "/", "bad.io/", "block"),
        4: ("farm.io", "/a", None, "block"),
        5: ("friend.io", "/a", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("notok.io", "", None, "allow"),
        9: ("ok.io", "/y", "ok.io/", "allow"),
    }
    assert url_filter.judged_pages(table.limit(0), rules).count() == 0


def test_leaks_are_found_with_two_words_replaced(spark, docs, no_docs):
    item = text(50, 14).split()
    changed = [*item]
    changed[3] = changed[9] = "other"
    leaks = [(20, text(21, 30) + " " + " ".join(item), "", 0, ""), (21, " ".join(changed).upper(), "", 0, "")]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    every = docs.unionByName(spark.createDataFrame(leaks, DOCS))
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(every, benchmark).collect()}
    assert found == {(20, 1), (21, 1)}
    assert decontamination.without_overlaps(every, benchmark).count() == docs.count()
    assert decontamination.benchmark_overlaps(no_docs, benchmark).count() == 0


def test_parts_of_long_items_are_found_amid_other_text(spark):
    item = text(51, 45).split()
    parts = {1: item[:13], 2: item[16:29], 3: item[12:32], 4: item[32:], 5: item[10:19]}
    rows = [(i, f"{text(70 + i, 40)} {' '.join(part)} {text(80 + i, 40)}", "", 0, "") for i, part in parts.items()]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {(r.doc_id, r.same_words, r.words) for r in found} == {(i, 13, 13) for i in (1, 2, 3, 4)}


def test_repeated_and_nearly_repeated_lines_are_cut(spark, docs, no_docs):
    line, other = text(60, 8), text(61, 8)
    rows = [(30, f"{line}\nshort\n{line}", "", 0, ""), (31, f"x\n{line[:9]}{line[10:]}\n{other}\nshort", "", 0, ""), (32, other, "", 0, "")]
    cut = line_dedup.without_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: (r.text, r.removed_lines) for r in cut.collect()} == {
        30: (f"{line}\nshort", 1),
        31: (f"x\n{other}\nshort", 1),
        32: ("", 1),
    }
    whole = line_dedup.without_repeated_lines(docs)
    assert {r.doc_id: r.text for r in whole.collect() if r.doc_id in (1, 4, 5, 6, 7)} == {
        r.doc_id: r.text for r in docs.collect() if r.doc_id in (1, 4, 5, 6, 7)
    }
    assert line_dedup.without_repeated_lines(no_docs).count() == 0


def test_long_lines_with_a_word_replaced_or_letters_changed_are_cut(spark):
    line, brief = text(62, 20), text(63, 8)[:45]
    words = line.split()
    near = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in (0, 9, 19)]
    near += [line[:20] + "#" + line[21:60] + "#" + line[61:], " ".join(words[:5] + words[6:]), line[5:]]
    near = [x for x in near if spark.range(1).select(F.levenshtein(F.lit(line), F.lit(x))).first()[0] <= 5]
    far = "#".join(line[i : i + 12] for i in range(0, len(line), 12))
    rows = [(i, x, "", 0, "") for i, x in enumerate([line, *near, far, brief, "###" + brief[3:]])]
    cut = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(near) >= 5
    assert cut == {i: "" if 1 <= i <= len(near) else x for i, x, *_ in rows}


def test_short_lines_are_cut_if_many_documents_hold_them(spark):
    rows = [(i, f"All rights reserved.\n\n---\n{'seldom' if i < 2 else i}\nAll rights reserved.", "", 0, "") for i in range(6)]
    rows.append((9, "\n".join(["again"] * 9), "", 0, ""))
    cut = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert cut == {0: "All rights reserved.\n\n---\nseldom", 1: "\n---\nseldom"} | {i: f"\n---\n{i}" for i in range(2, 6)} | {9: rows[-1][1]}


def segments(table, edits):
    """Every line with its own segments and with its substrings that can be another's."""
    found = {r.line: (r.line, set(), set()) for r in table.collect()}
    for r in line_dedup.with_segments(table, edits).collect():
        found[r.line][1 if r.own else 2].add(r.key)
    return list(found.values())


@pytest.mark.parametrize("most", [1, 5])
def test_edit_distance_equals_a_plain_one(spark, most):
    rng = random.Random(most)
    pairs = [("", ""), ("", "a"), ("ab", ""), ("é𝄞中", "é𝄞"), ("a" * 300, "a" * 299 + "b")]
    for _ in range(1500):
        a = [rng.choice("abc𝄞") for _ in range(rng.randint(0, 20))]
        b = [*a]
        for _ in range(rng.randint(0, 7)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        pairs.append(("".join(a), "".join(b)))
    table = spark.createDataFrame(pairs, "a string, b string")
    found = table.select(F.levenshtein("a", "b").alias("plain"), line_dedup.edit_distance(F.col("a"), F.col("b"), most).alias("banded")).collect()
    assert all(r.banded == r.plain if r.plain <= most else r.banded > most for r in found)


def test_only_lines_with_an_earlier_near_line_are_cut(spark):
    """A chain of drifting lines and many lines with a common beginning, against all pairs."""
    rng = random.Random(9)
    lines = [text(90, 12)]
    for _ in range(60):
        line = [*rng.choice(lines)]
        for _ in range(rng.randint(1, 4)):
            line[rng.randrange(len(line))] = rng.choice("abcdef")
        lines.append("".join(line))
    lines += [text(91, 6) + text(100 + i, 6) for i in range(30)]
    rows = [(len(lines) - i if i % 3 else i, line, "", 0, "") for i, line in enumerate(lines)]
    cut = line_dedup.without_repeated_lines(spark.createDataFrame([(i, r[1], *r[2:]) for i, r in enumerate(sorted(rows))], DOCS))
    found = {r.doc_id: r.text for r in cut.collect()}
    table = spark.createDataFrame([(i, r[1]) for i, r in enumerate(sorted(rows))], "i long, line string")
    pairs = table.join(table.toDF("j", "other"), F.col("j") < F.col("i")).select("i", F.levenshtein("line", "other").alias("d"), F.greatest(F.length("line"), F.length("other")).alias("n"))
    allowed = line_dedup.allowed_edits(F.col("n"), 5, 16)
    near = {r.i for r in pairs.where(F.col("d") <= allowed).collect()}
    assert 20 < len(near) < len(lines) - 20
    assert {i for i, x in found.items() if not x} == near


def test_lines_five_edits_apart_share_a_segment(spark):
    rng = random.Random(5)
    base = "".join(rng.choice("abcd") for _ in range(66))
    lines = {base}
    for _ in range(150):
        line = [*base[: rng.randint(62, 66)]]
        for at in rng.sample(range(60), rng.randint(1, 3)):
            line[at] = rng.choice(["", "a", "bc"])
        lines.add("".join(line))
    table = spark.createDataFrame([(x,) for x in sorted(lines)], "line string")
    keys = segments(table, 5)
    pairs = table.crossJoin(table.withColumnRenamed("line", "other")).where("length(line) <= length(other) and line != other")
    close = {(r.line, r.other) for r in pairs.where(F.levenshtein("line", "other") <= 5).collect()}
    found = {(a, b) for a, own_a, _ in keys for b, _, probes_b in keys if own_a & probes_b}
    assert len(close) > 500
    assert close <= found


def test_long_lines_share_a_segment_by_few_keys(spark):
    rng = random.Random(6)
    lines = [text(110 + i, 50) for i in range(3)] + ["".join(rng.choice("abcd") for _ in range(300))]
    for base in list(lines):
        for _ in range(60):
            line = [*base]
            for _ in range(rng.randint(1, 5)):
                line[rng.randrange(len(line))] = rng.choice(["", " ", "a", "b "])
            lines.append("".join(line))
    table = spark.createDataFrame([(x,) for x in sorted(set(lines))], "line string")
    assert line_dedup.with_segments(table.where("line LIKE '% % % % % % % %'"), 5, 16).count() < 20 * table.count()
    keys = segments(table, 5)
    pairs = table.crossJoin(table.withColumnRenamed("line", "other")).where("length(line) <= length(other) and line != other")
    close = {(r.line, r.other) for r in pairs.where(F.levenshtein("line", "other", 5) >= 0).collect()}
    assert len(close) > 500
    assert close <= {(a, b) for a, own_a, _ in keys for b, _, probes_b in keys if own_a & probes_b}


@pytest.mark.parametrize("edits", [1, 2])
def test_close_lines_share_a_segment(spark, edits):
    rng = random.Random(edits)
    lines = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(8, 12))) for _ in range(150)})
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    keys = segments(table, edits)
    pairs = table.crossJoin(table.withColumnRenamed("line", "other")).where("length(line) <= length(other) and line != other")
    close = {(r.line, r.other) for r in pairs.where(F.levenshtein("line", "other") <= edits).collect()}
    assert close <= {(a, b) for a, own_a, _ in keys for b, _, probes_b in keys if own_a & probes_b}


def test_grades_separate_held_out_texts(spark, no_docs):
    rng = random.Random(3)

    def made(i):
        words = text(i, 80).split()
        for _ in range((0, 6, 0)[i % 3]):
            words[rng.randrange(80)] = "rotten"
        return " ".join(words).upper() if i % 3 == 0 else " ".join(words)

    rows = [(i, made(i), "", 0, "") for i in range(1500)]
    docs = spark.createDataFrame([*rows, (None, None, "", 0, ""), (1700, "", "", 0, "")], DOCS)
    ratings = spark.createDataFrame([(i, i % 3) for i in range(1300)] + [(None, 1), (1700, None)], "doc_id long, grade int")
    kept = {r.doc_id for r in quality.selected(docs, ratings, top=2).collect()}
    held_out = range(1300, 1500)
    assert np.mean([(i in kept) == (i % 3 == 2) for i in held_out]) >= 0.97
    assert quality.selected(docs, ratings.limit(0), top=2).count() == docs.count()
    assert quality.selected(no_docs, ratings, top=2).count() == 0
    assert len(quality.scores(pa.array([], pa.string()), np.zeros(quality.BUCKETS, np.float32))) == 0


def test_personal_data_equals_plain_patterns(spark, docs, no_docs):
    odd = [
        "mail a.b@c.de, a@b.c%d@e.f or x@y or @",
        "ip 1.2.3.4.5.6.7.8 and 300.1.1.1 and 010.0.0.255",
        "card 4111 1111 1111 1111 and 4111-1111-1111-1112 5",
        "call +1 (988) 555-2485 or +12 or + 1 234 567 890",
        "é𝄞 +44 20 7946 0958 𝄞 a@b.co",
        "call (988) 555-2485 today",
        None,
    ]
    table = spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(odd)], DOCS)
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(value):
        digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    valid = {
        "email": lambda v: True,
        "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
        "card": luhn,
        "phone": lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15,
    }
    for r in personal_data.personal_data(table).collect():
        found = [(m.start(), list(plain).index(k), m.end(), k) for k, p in plain.items() for m in re.finditer(p, odd[r.doc_id] or "") if valid[k](m[0])]
        assert [tuple(s) for s in r.base] == sorted(found)
        assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))
    assert personal_data.personal_data(docs).count() == docs.count()
    assert personal_data.personal_data(no_docs).count() == 0


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 24)) * np.linspace(0.5, 1.5, 3000)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3020, [0.0] * 24), (3040, [float("nan")] * 24), (3060, [1.0]), (None, [1.0] * 24), (3080, [None] * 24)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, query_every=20, count=10).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 20))
    right = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        right += len({*np.argsort(-scores)[:10]} & {*group.vec_id})
        assert np.allclose(group.score, scores[group.vec_id], rtol=1e-12)
        assert list(group.sort_values("rank").score) == sorted(group.score, reverse=True)
    assert right >= 0.9 * len(found)
    assert neighbours.nearest_vectors(table.limit(0), query_every=20).count() == 0


def test_page_text_keeps_articles_and_cuts_shared_lines(spark):
    article = "<body><nav>Menu</nav><article><h1>Title</h1><p>One&nbsp;&amp; <b>two<p>three<div class=comments>no</div></article><footer>f</footer>"
    frame = "<div>Site name</div><div>{}</div><script>var a='</p>'</script><div>All rights</div>"
    pages = [(1, "http://a.b/1", article), (2, "http://c.d/x/1", frame.format("first")), (3, "http://c.d/x/2", frame.format("second")), (4, None, None), (5, "http://e.f", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in page_text.page_texts(table).collect()}
    assert found[1] == "Title One & two three"
    assert (found[4], found[5]) == ("", "")
    assert page_text.page_texts(table.limit(0)).count() == 0
    first, second = (page_text.text_blocks(frame.format(x)) for x in ("first", "second"))
    assert page_text.main_text(first, second) == "first"
    assert page_text.main_text(first, None) == "Site name first All rights"


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(0, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = [a[i] for i in sorted(page_text.common_lines(a, b))]
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(x in rest for x in found)


def test_checksums_of_token_ids_are_unsigned(spark):
    ids = np.array([1, 2, 3], "<u4").tobytes()
    assert spark.range(1).select(F.crc32(F.lit(ids))).first()[0] == zlib.crc32(ids)


def test_personal_data_in_long_texts(spark):
    """Made-up texts: an address spelt out with very many dots, and very many addresses."""
    mails = [f"to u{i}@a{'b' * (i % 40)}.org" for i in range(100_000)]
    rows = [(1, "x(at)b" + ".c" * 100_000, "", 0, ""), (2, ", ".join(mails), "", 0, "")]
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].base == []
    ends = np.cumsum([len(m) + 2 for m in mails]) - 2
    assert [(s.start, s.end) for s in found[2].base] == [(e - len(m) + 3, e) for e, m in zip(ends.tolist(), mails, strict=True)]


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 1000])
def test_sums_before_each_number(spark, size):
    numbers = list(range(1, size + 1))
    row = spark.createDataFrame([(numbers,)], "n array<int>").select(personal_data.sums_before(F.col("n")).alias("sums")).first()
    assert row.sums == [sum(numbers[:i]) for i in range(size)]


@pytest.mark.parametrize("size", [1, 2, 10, 21, 26, 40])
def test_small_tables_give_all_neighbours_asked_for(spark, size):
    """Vectors of equal length, some of them equal, so that scores tie; one row comes twice."""
    vectors = np.random.default_rng(size).normal(size=(size, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[size // 2 :] = vectors[: size - size // 2]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[-1]], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, query_every=20, count=20).collect()
    wanted = min(20, size - 1)
    for query in range(0, size, 20):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, wanted + 1))
        assert len({r[1] for r in mine} - {query}) == wanted
        assert mine == sorted(mine, key=lambda r: (-r[2], r[1]))


def test_slices_of_queries_change_no_neighbours(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(1000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 500)
    whole = set(neighbours.nearest_vectors(table, query_every=2, count=5, trees=4).collect())
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    assert set(neighbours.nearest_vectors(table, query_every=2, count=5, trees=4).collect()) == whole


@pytest.mark.parametrize(
    ("html", "wanted"),
    [
        ('<div class="layout with-sidebar"><article><p>a</article></div>', "a"),
        ('<form id=page><nav>n</nav><article><p>a</article><div class="comments"><article>c</article></div></form>', "a"),
        ('<article><div class="post-header"><h1>t</h1></div><p>a</article>', "t a"),
        ('<article><p>a<div class="related-work"><p>b</div><div class="Related">c</div></article>', "a b"),
        ('<body class="sidebar"><div class="sidebar">s</div><p>a', "a"),
        ("<form><p>a<select><option>o</select><nav>n</nav></form>", "a"),
        ("<form>search</form><p>a", "a"),
        ("<nav>n</nav><footer>f</footer>", ""),
        ("<main><header><h1>t</h1></header>a<form>f</form><script>s</script></main>", "t a"),
        ("<article>" + "<p>x y" * 100_000, " ".join(["x y"] * 100_000)),
        ("<div>" * 20_000 + "a", "a"),
    ],
)
def test_whole_articles_are_kept_in_odd_pages(html, wanted):
    assert page_text.main_text(page_text.text_blocks(html), None) == wanted


@pytest.mark.parametrize("sent", [decontamination.SENT_HASHES, 0])
def test_every_way_to_replace_words_is_found(spark, monkeypatch, sent):
    """All places of as many replaced words as the share allows, one more than that, and items that repeat themselves."""
    monkeypatch.setattr(decontamination, "SENT_HASHES", sent)
    items, rows, wanted = [], [], {}
    for words in range(4, 15):
        item = text(200 + words, words).split()
        items.append((words, " ".join(item)))
        allowed = 0 if words < 8 else min(words, 13) - -(-min(words, 13) * 4 // 5)
        for replaced in range(allowed + 2):
            for places in itertools.combinations(range(words), replaced):
                changed = ["new" if i in places else w for i, w in enumerate(item)]
                stretches = [changed[i : i + 13] for i in range(max(words - 12, 1))]
                wanted[len(rows)] = words if words > 4 and min(s.count("new") for s in stretches) <= allowed else None
                rows.append((len(rows), " ".join(changed), "", 0, ""))
    again = text(300, 6)
    items.append((99, f"{again} {text(301, 9)} {again} {text(302, 9)}"))
    wanted[len(rows)] = 99
    rows.append((len(rows), f"{again} {text(302, 7)}", "", 0, ""))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == {i: item for i, item in wanted.items() if item}
