"""Operators on small tables with nulls, empty texts, repeated rows and clashing columns, all made up here."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import bpe, decontaminate, fingerprints, jaccard_join, pii, queries, sharding, suffix_dedup, toxicity, url_filter

PASSAGE = " ".join(f"word{i}" for i in range(60))
ROWS = [(1, PASSAGE), (2, PASSAGE + " end"), (3, "other text of a few words"), (4, None), (5, ""), (6, "few words"),
        (6, "few words"), (None, "no id here at all, none"), (7, "ab" * 200), (8, "x " + PASSAGE)]
SCHEMA = "doc_id long, text string, spans string, key string, id string, n string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in ROWS], SCHEMA)


def test_repeated_passages(docs):
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    size = len(PASSAGE)
    assert rows[1].removed == [] and bytes(rows[2].kept) == b" end" and bytes(rows[8].kept) == b"x "
    assert [tuple(r) for r in rows[8].removed] == [(2, size + 2)]
    assert bytes(rows[7].kept) == b"ab" and rows[4].n_bytes == 0 and rows[6].removed == []
    assert suffix_dedup.remove_repeats(docs).count() == len(ROWS)
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_short_passage_in_many_documents(spark):
    # Every document holds the passage between other letters, some of which repeat.
    rng, passage = random.Random(4), PASSAGE[:90]
    ends = ["".join(rng.choices("abcdefgh ", k=60)) for _ in range(12)]
    texts = [rng.choice(ends)[rng.randrange(40):] + passage + rng.choice(ends)[:rng.randrange(40)] for _ in range(80)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        gone = set()
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(text[at:at + 100])
        expected[i] = "".join(c for at, c in enumerate(text) if at not in gone).encode()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for crowd in (5, 1000):
        assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(frame, crowd=crowd).collect()} == expected

    # Different texts with one least hash do not stay together.
    rows = pa.RecordBatch.from_pydict({"h": [7] * 80, "id": list(range(80)), "start": pa.array([0] * 80, pa.int32()),
                                       "text": [t.encode().ljust(150) for t in texts], "crowded": [True] * 80})
    dealt = pa.Table.from_batches(suffix_dedup._deal_strings(100)([rows])).to_pydict()
    assert len(dealt["h"]) == 80 * 51 + sum(max(0, len(t) - 150) for t in texts) and max(Counter(dealt["h"]).values()) < 5


def test_near_documents(docs):
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_documents(docs).collect()}
    assert rows == {1: (56, 1), 2: (57, 1), 8: (57, 1), 3: (2, 3), 4: (0, 4), 5: (0, 5), 6: (1, 6), 7: (1, 7),
                    None: (2, None)}
    assert jaccard_join.near_documents(docs.limit(0)).count() == 0


def test_all_rows_come_back(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, None), (None, "few words")], "item_id int, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs, items).collect()}
    assert found[2] == (60, ["1"]) and found[4] == (0, []) and found[6][0] == 2
    results = [lambda d: bpe.encode_documents(d, queries.tokenizer_file()), fingerprints.edit_likeness,
               lambda d: pii.replace_personal_data(d, "key"), lambda d: sharding.assign_shards(d, "doc_id", ["a", "b"])]
    for operator in results:
        assert operator(docs).count() == len(ROWS) and operator(docs.limit(0)).count() == 0


def test_edited_copies(docs):
    rows = {r.doc_id: r for r in fingerprints.edit_likeness(docs.where("doc_id is not null").distinct()).collect()}
    assert (rows[3].edited, rows[3].n_chars) == ("other text of a few", 25)
    assert rows[8].edited[:-100].startswith("x word0") and rows[8].edited.endswith(PASSAGE[:len("x " + PASSAGE) // 4])
    assert rows[1].near_next > 0.8 > rows[2].near_next and rows[4].fingerprint == rows[5].fingerprint


def test_fingerprints_weigh_counts(spark):
    words = [f"w{i:03d}" for i in range(400)]
    often = lambda low, high: " ".join(w for i, w in enumerate(words) for _ in range(high if i % 2 else low))
    pairs = [("a a a b", "a b b b"), (often(1, 3), often(3, 1)), (PASSAGE, " ".join([PASSAGE] * 1000)),
             (often(1, 3), " ".join(reversed(often(1, 3).split())))]
    frame = spark.createDataFrame(pairs, "a string, b string")
    a, b = fingerprints.signature(F.col("a")), fingerprints.signature(F.col("b"))
    few, third, line, same = [r[0] for r in frame.select(fingerprints.likeness(a, b)).collect()]
    assert few < 1 and abs(third - 1 / 3) < 0.2 and line < 0.1 and same == 1
    terms = spark.range(1).select(fingerprints.counted(F.split(F.lit("b a b c b"), " "))).first()[0]
    assert [tuple(t) for t in terms] == [("a", 1), ("b", 3), ("c", 1)]


def test_urls(spark):
    urls = ["https://A.example.org/es/1", "http://example.org/en/12?x", "http://example.org", "x://b.com/fr/", None,
            "no url", "http://spam.net/a", "http://good.net/#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.judge_urls(pages, queries.URL_RULES, ["spam"]).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1][2:] == ("example.org/en/1", "block") and got[2] == ("example.org", "", None, "allow")
    assert got[3][2:] == ("com/fr/", "allow") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][3] == "block" and got[7] == ("good.net", "/", None, "allow")


def test_long_list_of_blocked_domains(spark):
    domains = spark.range(150_000).select(F.format_string("Site%d.net", "id").alias("domain"), F.lit(1).alias("host"))
    domains = domains.union(spark.createDataFrame([(None, 1), ("", 1), ("deep.site150001.net", 1)], "domain string, host int"))
    # Every third page lies on a listed site; some hosts only resemble one.
    host = F.expr("""case id % 3 when 0 then format_string('a.b.site%d.NET', id) when 1 then format_string('xsite%d.net', id)
                     else format_string('site%d.net.org', id) end""")
    pages = spark.range(6_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), host, F.lit("/x")).alias("url"))
    pages = pages.union(spark.createDataFrame([(-1, None), (-2, "http://site150001.net"), (-3, "http://x.deep.site150001.net")],
                                              "page_id long, url string"))
    judged = url_filter.judge_urls(pages, [url_filter.Rule("allow", "site3.net")], [], blocked_domains=domains)
    blocked = {r.page_id for r in judged.where("verdict = 'block'").collect()}
    assert judged.count() == 6_003 and blocked == {i for i in range(6_000) if i % 3 == 0 and i != 3} | {-3}
    assert url_filter.judge_urls(pages.limit(0), [], [], blocked_domains=domains).count() == 0


def test_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 37 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(spark, F.col("key")) != F.col("listed")).count() == 0


def test_lexicon_holds_whole_and_short_words(spark):
    # Made-up insults: one shares its first letters with ordinary words, one is shorter than a stem, one has many endings.
    toxic = [(f"you bocoos {i}", 1) for i in range(30)] + [(f"oh zut {i}", 1) for i in range(30)] + [
        (f"what a grumf{i}", 1) for i in range(30)]
    clean = [(f"a bocoda of wood {i}, oh what you zu", 0) for i in range(90)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    assert {"bocoos", "zut", "grum*"} <= lexicon and not {"bocoda", "boco*", "zu"} & lexicon
    hits = [toxicity.features(t, lexicon)[1] for t in ("Bocoos!", "zut, zut", "grumfling", "a bocoda", None)]
    assert hits == [1, 2, 1, 0, 0]
    assert [toxicity.features(t, lexicon)[4] for t in ("b0c00s!", "bocoos...", "b0c0da")] == [100, 0, 0]
