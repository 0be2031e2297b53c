"""Corpus operators on small rows made up here, with nulls, repeats and odd texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import queries, stages
from lakeshore.llm.components import components
from lakeshore.llm.language_id import identify_languages, learn_languages
from lakeshore.llm.licence_scan import scan_licences
from lakeshore.llm.near_duplicates import near_duplicates
from lakeshore.llm.passage_dedup import remove_repeated_passages
from lakeshore.llm.perplexity_rules import apply_quality_rules, discounts, text_counts, word_difficulty
from lakeshore.llm.quality_classifier import score_quality, train_quality
from lakeshore.llm.secret_scan import scan_secrets
from lakeshore.llm.sequence_packing import best_fit, pack_documents
from lakeshore.llm.source_mixing import mix_sources, order_of_blocks, schedule
from lakeshore.llm.vector_search import nearest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, mix int"


def prose(seed: int, words: int, alphabet: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(alphabet, k=r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty, very long and repeated rows; column names that clash."""
    long = prose(1, 300)
    near = " ".join(["changed", *long.split()[1:]])
    rows = [(1, long, "aa", "s1"), (2, long, "aa", "s1"), (3, near, None, "s2"), (4, None, None, None),
            (5, "", "aa", "s1"), (6, "  \n ", "aa", "s1"), (7, "Two words", "aa", "s2"),
            (8, "two WORDS", "aa", "s2"), (None, prose(2, 80), "aa", "s1"), (9, prose(3, 30000), "aa", "s1"),
            (10, prose(4, 60), "aa", "s3"), (10, prose(4, 60), "aa", "s3"), (11, "same " * 200, "aa", "s3"),
            (12, "1234 5678 !", "aa", "s3")]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", 1) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 140)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


def test_near_duplicates(docs, none):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 5, 6, 7, 7]
    assert got[None] == (None, True) and not got[3][1] and got[4][1]
    assert near_duplicates(none).count() == 0


@pytest.mark.parametrize("common", [5000, 2])
def test_repeated_passages_equal_brute_force(spark, docs, none, common):
    shared = prose(9, 70)
    rows = [(i, f"{prose(20 + i, 40)} {shared} {prose(40 + i, 40)}é" * (1 + i % 2)) for i in range(6)]
    rows += [(6 + i, rows[0][1]) for i in range(3)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    seen = Counter(t[i:i + 200] for _, s in rows for t in [s.encode()] for i in range(len(t) - 199))
    for r in remove_repeated_passages(texts, with_kept=True, common=common).collect():
        t = dict(rows)[r.doc_id].encode()
        gone = {j for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        kept = bytes(c for i, c in enumerate(t) if i not in gone)
        assert (r.n_removed, r.kept_sha256, bytes(r.kept)) == (len(gone), hashlib.sha256(kept).hexdigest(), kept)
    got = {r.doc_id: r for r in remove_repeated_passages(docs, common=common).collect()}
    assert got[1].n_removed == got[1].n_bytes and got[4].n_bytes == 0 and got[9].n_removed == 0
    assert got[11].n_removed == 1000
    assert remove_repeated_passages(none).count() == 0


def test_secrets(spark, none):
    """All credentials here are made up for the test."""
    key, hexes = "AKIA" + "Q7" * 8, "0a1b" * 8
    rows = [(i, f"é {key} token = \"{hexes}\" password: abc", f"s{i}") for i in range(4)]
    rows += [(9, "API_KEY=zz9zz9", "s1"), (10, None, None), (11, "", "s1")]
    found = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(
        rows, "doc_id long, text string, source string")).collect()}
    spans = "access:2:22,assign:23:64,hex:32:64"
    assert found[0].spans == spans and found[0].n_live == 0
    assert found[0].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (found[0].n_assign, found[0].n_access, found[0].n_hex) == (1, 1, 1)
    assert found[9].spans == "assign:0:14" and found[9].n_live == 1 and found[10].spans == ""
    assert scan_secrets(none).count() == 0


def test_each_kind_of_secret_is_counted_by_itself(spark):
    """All credentials here are made up for the test."""
    access, hexes, word = "AKIA" + "Q7" * 8, "0a1b" * 8, "token=zz9zz9"
    texts = [hexes, f"{word} {word}", f"{access} {hexes} {hexes}", f"{hexes} {word} {access} {word}"]
    found = scan_secrets(spark.createDataFrame(
        [(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    assert sorted((r.doc_id, r.n_assign, r.n_access, r.n_hex) for r in found.collect()) == [
        (0, 0, 0, 1), (1, 2, 0, 0), (2, 0, 1, 2), (3, 2, 1, 1)]


def test_secrets_are_judged_by_their_owners(spark):
    """All credentials here are made up for the test."""
    one, rare, common = ("Ab1Cd2Ef3Gh4" + x * 24 for x in "xyz")
    rows = [(i, f"{i} {one}", "a") for i in range(60)]
    rows += [(100 + i, f"{i} {common}" + f" {rare}" * (i % 20 == 0), "bc"[i % 2]) for i in range(60)]
    rows += [(200 + i, f"{i} {rare}" if i == 1 else "plain", "bc"[i % 2]) for i in range(60)]
    found = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(
        rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i].n_live == 1 and found[i].spans.startswith("random:") for i in range(60))
    assert found[100].n_live == found[201].n_live == 1 and found[101].spans == ""


def test_every_source_stays_within_one_block():
    parts, blocks = [7, 2, 1, 10], [63, 40, 2, 17]
    order = order_of_blocks(parts, blocks)
    done = np.zeros(4)
    for n, (source, _) in enumerate(order, 1):
        done[source] += 1
        assert np.all(np.abs(done - n * np.array([7, 2, 1, 10]) / 20) < 1)
    slots = {}
    for s, k, first, last, start, length, slot in schedule(parts, blocks):
        for p in range(first, last + 1):
            slots[start + (p - first) * length + slot] = (s, k + p * parts[s])
    assert sorted(slots) == list(range(sum(blocks)))
    assert Counter(s for s, _ in slots.values()) == dict(enumerate(blocks))


def test_mixing_keeps_every_row(docs, none):
    mixed = mix_sources(docs, block_words=50, bucket_rows=2)
    assert mixed.count() == docs.count()
    assert mixed.where("mix.slot is null").count() == 0
    assert mix_sources(none).count() == 0


def test_packing(docs, none):
    pieces = [(5, "a", 1), (5, "a", 1), (5, "a", 2), (3, "b", None), (2, "c", 3)]
    bins = best_fit(pieces, 10, 2)
    assert bins[0][0] != bins[1][0] and len({b for b, _ in bins}) == 2
    got = pack_documents(docs, capacity=100, with_text=True).toPandas()
    want = [w for r in docs.where("doc_id = 9").collect() for w in r.text.split()]
    mine = got[got.doc_id == 9].sort_values("first_word")
    assert " ".join(mine.text).split() == want
    assert got.groupby("sequence_id").n_words.sum().max() <= 100
    assert pack_documents(none).count() == 0


def test_clusters_are_joined_to_counted_words(spark, docs):
    """The join takes no texts, which would be sorted and exchanged for nothing."""
    known = docs.where("doc_id is not null").select(F.col("doc_id").alias("id")).distinct()
    clusters = known.withColumn("cluster", F.expr("nullif(id % 3, 1)"))
    got = pack_documents(docs, capacity=100, clusters=clusters)
    above = got._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[0]
    assert "Join" in above and "text#" not in above and "counted#" not in above
    same = pack_documents(docs.withColumn("of", F.expr("nullif(doc_id % 3, 1)")), capacity=100, cluster_col="of")
    assert sorted(map(str, got.collect())) == sorted(map(str, same.collect()))


def test_sequences_are_full_whatever_the_sources():
    r = random.Random(5)
    lengths = [min(2048, int(r.lognormvariate(5.5, 1))) + 1 for _ in range(3000)]
    for sources in (1, 2, 40):
        bins = best_fit([(n, i % sources, i) for i, n in enumerate(lengths)], 2049, 3)
        assert sum(lengths) > 0.97 * 2049 * len({b for b, _ in bins})
    # One source with a third of the pieces, and the most that each of the small ones has in a sequence.
    of = ["large" if i % 3 == 0 else i % 200 for i in range(len(lengths))]
    bins = best_fit([(n, s, i) for i, (n, s) in enumerate(zip(lengths, of))], 2049, 3)
    assert sum(lengths) > 0.97 * 2049 * len({b for b, _ in bins})
    assert max(n for (_, s), n in Counter((b, s) for (b, _), s in zip(bins, of)).items() if s != "large") <= 3


def test_languages(spark, docs, none):
    rows = [(i, prose(i, 60, "abcde" if i % 2 else "vwxyz"), "ab" if i % 2 else "yz") for i in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(known, F.col("doc_id") < 40)
    right = identify_languages(known.where("doc_id >= 40"), model)
    assert right.where("lang = lang_pred").count() == 20
    odd = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert odd[4] == odd[5] == odd[12] == "und" and odd[7] != "und"
    assert identify_languages(docs, learn_languages(none, F.lit(True))).where("lang_pred <> 'und'").count() == 0


def test_quality_classifier_on_held_out_rows(spark, docs):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60, "#$%ab"), int(i % 3 > 0)) for i in range(240)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality(known.drop("quality"), known.drop("text"), F.col("doc_id") < 160)
    scored = score_quality(known.where("doc_id >= 160"), model)
    assert scored.where("(score >= 0.5) = (quality = 1)").count() >= 76
    assert {r.score for r in score_quality(docs, model).where("doc_id in (4, 5)").collect()} == {0.0}


def test_quality_rules(docs, none):
    assert text_counts("a b c a b c\n#é\n#é".encode()) == (8, 10, 2, 1, 6)
    assert text_counts(None) == (0, 0, 0, 0, 0)
    got = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert got[11].base_failed and got[11].n_repeat_words == 200 and not got[4].kept and got[1].kept
    assert apply_quality_rules(none).count() == 0


@pytest.mark.parametrize("alphabet", ["abcdefgh", "абвгдежз"])
def test_quality_rules_reject_shuffled_words(spark, alphabet):
    """Made-up prose in which each word has three successors; one text has its words shuffled."""
    words = list(dict.fromkeys(prose(1, 400, alphabet).split()))

    def text(seed):
        r, at = random.Random(seed), seed
        return [words[at := (at * 7 + r.randint(1, 3)) % len(words)] for _ in range(300)]

    texts = [text(i) for i in range(200)]
    random.Random(0).shuffle(texts[7])
    rows = [(i, " ".join(t), "aa") for i, t in enumerate(texts)]
    got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r.doc_id for r in got.where("not kept").collect()] == [7]


def test_word_difficulty_equals_plain_counts():
    r = random.Random(5)
    seen = [(r.randint(0, 20), int(r.expovariate(0.2)), r.randint(20, 90)) for _ in range(3000)]
    n = Counter((c, w) for c, w, _ in seen)
    cut = discounts(np.array(list(n.values())))
    taken = {k: 1 if x == 1 else cut[min(x, 3)] for k, x in n.items()}
    total = Counter(c for c, _, _ in seen)
    left = {c: sum(t for k, t in taken.items() if k[0] == c) for c in total}
    want = [-np.log((n[c, w] - taken[c, w] + left[c] * np.exp(1 - 2 ** (s / 24))) / total[c]) for c, w, s in seen]
    assert np.allclose(word_difficulty(np.array([c << 32 | w << 8 | s for c, w, s in seen], np.uint64)), want)


def test_licences_are_inherited_from_the_nearest_directory(spark, none):
    rows = [(1, "r/LICENSE", "The MIT License (MIT)\nwith more text"), (2, "r/a/f", "plain"), (3, "q/f", None),
            (4, "r/b/COPYING", "Licensed under the Apache License, Version 2.0"), (5, "r/b/c/f", ""),
            (6, None, "text")]
    files = spark.createDataFrame(rows, "doc_id long, place string, text string")
    got = {r.doc_id: (r.licence, r.origin) for r in scan_licences(files, F.col("place")).collect()}
    assert got == {1: ("MIT", "own"), 2: ("MIT", "inherited"), 3: (None, "none"), 4: ("Apache-2.0", "own"),
                   5: ("Apache-2.0", "inherited"), 6: (None, "none")}
    assert scan_licences(none, F.col("source")).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    r = np.random.default_rng(3)
    v = r.normal(size=(300, 8))
    v[50:90] = v[50]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for x in nearest(table, F.col("vec_id") % 50 == 0, k=5).orderBy("rank").collect():
        got.setdefault(x.query_id, []).append(x.vec_id)
    for q in range(0, 300, 50):
        scores = np.round(v @ v[q], 9)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q]
        assert got[q] == order[:5]
    assert nearest(table.where("vec_id > 399"), F.lit(True)).count() == 0


def test_stages_keep_the_columns(spark, docs, none):
    left = docs
    for stage, most in ((stages.known_languages, 14), (stages.one_of_each, 10), (stages.without_secrets, 10),
                        (stages.mixed, 10)):
        assert stage(spark, none, "").columns == none.columns
        left = stage(spark, left, "")
        assert left.columns == docs.columns and 0 < left.count() <= most
    assert stages.packed(spark, left, "").count() > 0


def test_sequences_follow_the_mixture(spark):
    rows = [(i, prose(i, 40), "aa", "large" if i % 9 else "small") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    slots = {r.doc_id: r.slot for r in mix_sources(docs).select("row.doc_id", "mix.slot").collect()}
    packed = stages.packed(spark, docs, "").select("sequence_id", "doc_id", "source").collect()
    assert {r.doc_id for r in packed} == set(slots)
    shards = [shard for _, shard in sorted((slots[r.doc_id], r.sequence_id >> 32) for r in packed)]
    assert shards == sorted(shards) and len(set(shards)) > 1
    assert {r.source for r in packed if r.sequence_id >> 32 == shards[-1]} == {"large"}


def test_near_duplicates_are_packed_apart(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = queries.packed_sequences(spark, str(tmp_path)).collect()
    of = {i: {r.sequence_id for r in packed if r.doc_id == i} for i in (1, 2, 3, 7, 8)}
    assert len(of[1] | of[2] | of[3]) == 3 and not of[7] & of[8]
    assert len([r for r in packed if r.doc_id == 10]) == 2 and any(r.doc_id is None for r in packed)
