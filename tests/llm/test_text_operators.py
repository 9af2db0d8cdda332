"""Operators for training text against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (
    decontamination,
    licenses,
    line_repeats,
    near_duplicates,
    queries,
    site_quality,
    token_files,
    token_lengths,
    toxicity,
    weak_rules,
    word_bpe,
)
from ledgerline.llm.words import WORD, bag_similarity

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, extra string"

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "su", "ta") for b in ("ra", "ne", "ti", "do") for c in ("", "n", "s", "ck")]

#: Texts made up for the tests: empty, blank, signs only, white space of all kinds, repeats.
ODD_TEXTS = [None, "", " ", "...", "a", "a b", "\n\n\n", "x  y\t z \n\n q", "\x1c a\x85b　c\x0bd", "é É ñ ß 中文 字", "the " * 3000, "it's <|endoftext|>  odd"]


def sentence(rng, n=60):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts, start=0):
    rows = [(start + i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def tokenizer(name):
    return Tokenizer.from_file(queries.tokenizer_file(name))


def similarity(a, b):
    def bag(text):
        words = WORD.findall((text or "").lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_similar_bags_share_a_rare_key():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 50, near_duplicates.RARITY_SLOTS)
    for _ in range(400):
        base = rng.integers(0, 2**60, rng.integers(1, 300)).astype(np.uint64)
        copy = base[rng.random(len(base)) > rng.uniform(0, 0.15)]
        copy = np.concatenate([copy, copy[: rng.integers(0, 4)], rng.integers(0, 2**60, rng.integers(0, 1 + len(base) // 15)).astype(np.uint64)])
        if len(copy):
            a, b = (np.unique(x, return_counts=True) for x in (base, copy))
            x, y = (dict(zip(*near_duplicates.rare_keys(bag, counts, 0.8), strict=True)) for bag in (a, b))
            shared = any(x[k] == 2 or x[k] != y[k] for k in x.keys() & y.keys())
            assert shared or bag_similarity(a, b) < 0.8


def test_families_below_the_threshold_are_not_paired(spark):
    # Texts of a family that share four fifths of their words, too few for 0.8 similar shingles.
    rng = random.Random(8)
    sizes = []
    for n in (60, 120):
        common = sentence(rng, 400)
        texts = [f"{common} " + " ".join(f"own{k}x{i}" for i in range(100)) for k in range(n)]
        table = frame(spark, texts).select("doc_id", "text")
        keys = near_duplicates._rare_shingles(table, 0.8)
        nobody = spark.createDataFrame([], "node bigint, component bigint")
        sizes.append(near_duplicates._pairs_across(keys, nobody).count())
    assert sizes == [0, 0]


def test_near_duplicate_classes_match_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(8):
        words = sentence(rng, 120).split()
        for changes in (0, 0, 1, 2, 3, 9):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    group = {i: i for i in range(len(texts))}
    for i, a in enumerate(texts):
        for j in range(i):
            if similarity(a, texts[j]) >= 0.8 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    docs = frame(spark, texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == group
    kept = near_duplicates.keep_one_per_class(docs.union(docs.where("doc_id = 20")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_near_duplicates_of_an_empty_table(spark):
    classes = near_duplicates.near_duplicates(frame(spark, []))
    assert classes.columns == ["doc_id", "class_id"] and classes.count() == 0


def test_signature_agreement_is_the_weighted_similarity():
    rng = np.random.default_rng(3)
    keys, a = rng.integers(1, 1 << 62, 200).astype(np.uint64), rng.integers(1, 40, 200)
    b = np.maximum(1, a - rng.integers(0, 15, 200))
    agree = (near_duplicates.bag_minhash(keys, a, 2048) == near_duplicates.bag_minhash(keys, b, 2048)).mean()
    assert agree == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_benchmark_items_are_found_with_small_changes_and_only_there(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (8, 15, 22, 31, 44, 59, 90)]
    texts = []
    for item in items:
        texts.append(f"{sentence(rng, rng.randrange(40))}. {item.upper()}! {sentence(rng, 30)}")
    words = items[5].split()
    texts.append(f"{sentence(rng, 33)} {' '.join(['new', *words[1:]])} {sentence(rng, 9)}")
    clean = [*ODD_TEXTS, *(sentence(rng, 400) for _ in range(20)), " ".join(items[6].split()[:30])]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "a b"), (52, "")], "item_id bigint, text string")
    found = decontamination.benchmark_matches(frame(spark, texts + clean), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((i, i) for i in range(7)), (7, 5)}
    for r in found[:7]:
        if r.doc_id < 7:
            own = WORD.findall(texts[r.doc_id].lower())[r.first_word : r.first_word + r.n_words]
            assert own == items[r.item_id].split()
    kept = decontamination.without_benchmark_items(frame(spark, texts + clean), benchmark)
    assert kept.count() == len(clean)
    assert decontamination.benchmark_matches(frame(spark, texts), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("per_pass", [20_000, 2])
def test_changed_copies_of_repeated_items_are_found(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
    rng = random.Random(12)
    item, intro = sentence(rng, 60), sentence(rng, 40)
    items = [item, item.upper(), *(f"{intro} {sentence(rng, 20)}" for _ in range(4))]

    def changed(text, at):
        words = text.split()
        return " ".join([*words[:at], "changed", *words[at + 1 :]])

    texts = [f"{sentence(rng, 20)} {changed(item, 30)} {sentence(rng, 20)}", changed(items[3], 20)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = decontamination.benchmark_matches(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (0, 1), (1, 3)}
    assert all(r.similarity == pytest.approx(51 / 61) for r in found if r.doc_id == 0)


def test_benchmark_items_of_one_word_many_times_are_found(spark):
    item = "word " * 40_000
    benchmark = spark.createDataFrame([(1, item), (2, sentence(random.Random(3), 60))], "item_id bigint, text string")
    found = decontamination.benchmark_matches(frame(spark, [item, sentence(random.Random(4), 60)]), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1)]


def test_repeated_passages_go_and_everything_else_stays(spark):
    rng = random.Random(2)
    lines = [sentence(rng, 8) + "." for _ in range(30)]
    passage, long_line = "\n".join(lines[:5]), sentence(rng, 55)
    texts = [
        f"{lines[10]}\n{passage}\n{lines[11]}",
        f"{lines[12]}\n{passage}\n{lines[13]}",
        f"{lines[14]}\n{long_line}\n{lines[15]}",
        f"{long_line}\n{lines[16]}",
        f"{lines[17]}\n{lines[10]}\n{lines[18]}",
        *ODD_TEXTS,
    ]
    got = {r.doc_id: r for r in line_repeats.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got[1].text == f"{lines[12]}\n{lines[13]}"
    assert got[3].text == lines[16]
    unchanged = [i for i in range(len(texts)) if i not in (1, 3) and texts[i] != "the " * 3000]
    assert all(got[i].text == texts[i] and got[i].n_removed == 0 for i in unchanged)
    assert got[0].extra == "x" and len(got) == len(texts)
    assert got[texts.index("the " * 3000)].text == "the " * 56  # three pieces of a repeating line and its end


def test_line_removal_keeps_columns_of_any_name(spark):
    docs = frame(spark, ["a\n" * 3, None]).withColumn("repeats", F.lit(7)).withColumn("n_removed", F.lit("old"))
    got = line_repeats.remove_repeated_lines(docs)
    assert got.columns == [*[c for c in docs.columns if c != "n_removed"], "n_removed"]
    assert [(r.repeats, r.n_removed) for r in got.collect()] == [(7, 0)] * 2


def test_repeated_passages_of_short_lines_go(spark):
    menu = "\n".join(WORDS[:60])
    texts = [f"First page\n{menu}\nfirst end", f"Second page\n{menu}\nsecond end", "One\na\nb\nc\nmore", "Two\na\nb\nc\nother"]
    got = {r.doc_id: r for r in line_repeats.remove_repeated_lines(frame(spark, texts)).collect()}
    assert (got[1].text, got[1].n_removed) == ("Second page\nsecond end", 60)
    assert all(got[i].text == texts[i] for i in (0, 2, 3))  # three letters in a row are no passage


def test_repeated_passages_inside_long_lines_go_wherever_they_start(spark):
    rng = random.Random(6)
    spoken = sentence(rng, 300)
    hindi = " ".join(sentence(rng, 7) + "।" for _ in range(20))
    chinese = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(400))
    texts = [f"{sentence(rng, 20)} {spoken} {sentence(rng, 20)}", hindi, chinese]
    for n in range(1, 17):
        texts.append(f"{sentence(rng, 20 + n)} {spoken} {sentence(rng, 20)}")
    texts += [f"{sentence(rng, 5)} {hindi}", f"{chr(0x7000) * 3}{chinese}", *ODD_TEXTS]
    assert ["".join(lines) for lines in line_repeats.split_lines(texts)] == [text or "" for text in texts]
    got = {r.doc_id: r.text for r in line_repeats.remove_repeated_lines(frame(spark, texts)).collect()}
    assert [got[i] for i in range(3)] == texts[:3]
    for i in range(3, 19):
        assert len(got[i].split()) < len(texts[i].split()) - 250
    assert len(got[19].split()) <= 12 and len(got[20]) < 50


def test_token_files_round_trip(spark, scratch_dir):
    texts = [*ODD_TEXTS, *(sentence(random.Random(i), 40) + ".\n" for i in range(30))]
    docs = frame(spark, texts).repartition(5)
    file = queries.tokenizer_file(queries.BYTE_LEVEL)
    manifest = token_files.write_token_files(docs, scratch_dir, file)
    rows = sorted(token_files.read_token_files(manifest, scratch_dir).collect(), key=lambda r: r.doc_id)
    t, start = tokenizer(queries.BYTE_LEVEL), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*t.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.start == start
        start += len(ids)
    found = [token_files.read_document(scratch_dir, r.file, 14) for r in manifest.collect()]
    assert [x.tolist() for files in found for x in files] == [np.frombuffer(rows[14].ids, "<u4").tolist()]


def test_damaged_frame_is_reported(scratch_dir):
    path = os.path.join(scratch_dir, "frames")
    with open(path, "wb") as f:
        writer = token_files.FrameWriter(f)
        writer.add(b"first" * 100)
        writer.add(b"second" * 100)
        writer.finish()
    with open(path, "r+b") as f:
        reader = token_files.FrameReader(f)
        assert reader[1] == b"second" * 100
        reader.table = reader.table.copy()
        reader.table[0, 2] += 1
        with pytest.raises(ValueError, match="damaged"):
            reader[0]


def test_context_totals_equal_a_sum_over_documents(spark):
    texts = [*ODD_TEXTS, *(sentence(random.Random(i), i) for i in range(1, 25))]
    t = tokenizer(queries.BYTE_LEVEL)
    lengths = [len(t.encode(x or "", add_special_tokens=False).ids) for x in texts]
    totals = token_lengths.context_totals(token_lengths.length_histogram(frame(spark, texts), queries.tokenizer_file(queries.BYTE_LEVEL)))
    for r in totals.collect():
        longer = [n for n in lengths if n > r.n_tokens]
        assert (r.docs_longer, r.tokens_longer) == (len(longer), sum(longer))
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
    for r in token_lengths.totals_for_limits(totals, [0, 17, 10**6]).collect():
        assert r.tokens_truncated == sum(min(n, r.context) for n in lengths)


def test_word_bpe_equals_the_tokenizer(spark):
    texts = [*ODD_TEXTS, *(sentence(random.Random(i), 40) + ".\n" for i in range(30)), "Ǆ İx ΑΣ é ́x"]
    t = tokenizer(queries.WORD_BASED)
    coded = word_bpe.encode_and_decode(frame(spark, texts), queries.tokenizer_file(queries.WORD_BASED), block_words=500)
    got = {r.doc_id: r for r in coded.collect()}
    for i, text in enumerate(texts):
        ids = t.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == t.decode(ids, skip_special_tokens=False)


def test_a_process_loads_a_word_tokenizer_once(tmp_path):
    file = tmp_path / "words.json"
    file.write_bytes(open(queries.tokenizer_file(queries.WORD_BASED), "rb").read())
    first = word_bpe.load_tokenizer(str(file))
    assert word_bpe.load_tokenizer(str(file)) is first
    os.utime(file, ns=(1, 1))
    assert word_bpe.load_tokenizer(str(file)) is not first  # the file has changed


def test_digests_of_encoded_documents(spark, scratch_dir):
    texts = [*ODD_TEXTS, *(sentence(random.Random(i), 40) for i in range(5))]
    frame(spark, texts).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = queries.encoded_documents(spark, scratch_dir)
    assert "sha2(" not in found._jdf.queryExecution().toString()  # ids and texts don't become rows first
    t = tokenizer(queries.WORD_BASED)
    got = {r.doc_id: r[1:] for r in found.collect()}
    for i, text in enumerate(texts):
        ids = t.encode(text or "", add_special_tokens=False).ids
        written = " ".join(map(str, ids)), t.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in written))


def measures(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(triples)
    covered = {i + k for i, x in enumerate(triples) if seen[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip("\x20\x09\x0a\x0b\x0c\x0d")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_rule_measures_and_verdicts(spark):
    rng = random.Random(4)
    good = [". ".join(sentence(rng, 9) for _ in range(12)) + ".\n" + sentence(rng, 9) + "." for _ in range(40)]
    bad = [" ".join(w + "$$$" for w in sentence(rng, 80).split()) for _ in range(6)]
    texts = [*ODD_TEXTS, "a b c a b c\na b c\na b c\n", *good, *bad]
    got = {r.doc_id: r for r in weak_rules.quality_verdicts(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text), repr(text)[:60]
    first = len(ODD_TEXTS) + 1
    assert all(got[i].kept for i in range(first, first + len(good)))
    assert not any(got[i].kept for i in [*range(first), *range(first + len(good), len(texts))])


def test_licences(spark):
    rng = random.Random(9)
    filler = sentence(rng, 30)
    texts = [
        f"{filler}\nReleased under the MIT License.",
        f"{filler}. This work is licensed under the GNU General Public License, version 3. {filler}",
        f"Licensed under CC BY-NC 4.0. {filler}",
        "Apache\nLicense and the mit-license",
        "a license from MIT for the general public",
        *ODD_TEXTS,
    ]
    got = {r.doc_id: r for r in licenses.licence_labels(frame(spark, texts)).collect()}
    assert (got[0].base_labels, got[0].labels, got[0].first_word, got[0].n_words) == ("mit", "mit", 33, 35)
    assert (got[1].base_labels, got[1].labels, got[1].n_base) == ("gpl", "gpl", 1)
    assert (got[2].base_labels, got[2].labels, got[2].first_word) == ("", "cc-by-nc", None)
    assert (got[3].base_labels, got[3].n_base, got[3].first_word, got[3].last_word) == ("apache,mit", 2, 0, 4)
    assert all(got[i].labels == "" and got[i].score == 0 for i in range(4, len(texts)))


def test_every_notice_of_a_text_is_reported(spark):
    mit, bsd = (next(text for label, text, _ in licenses.NOTICES if label == x and "permi" in text) for x in ("mit", "bsd"))
    texts = [f"{mit}. {bsd}. All rights reserved.", *(["All rights reserved."] * 30)]
    got = {r.doc_id: r.labels for r in licenses.licence_labels(frame(spark, texts)).collect()}
    assert got[0] == "all-rights-reserved,bsd,mit" and got[1] == "all-rights-reserved"


def brute_force_labels(text, min_share=0.6):
    """Labels of every notice compared at every word of the text."""
    index, words = licenses.NoticeIndex(licenses.NOTICES), re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    labels = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {' '.join(words)} "}
    for label, notice, weights, (key, size) in zip(index.labels, index.words, index.weights, index.keys, strict=True):
        for begin in range(-len(notice), len(words)):
            there = [0 <= begin + i < len(words) and words[begin + i] == w for i, w in enumerate(notice)]
            if all(there[key : key + size]) and sum(x for x, t in zip(weights, there, strict=True) if t) >= min_share:
                labels.add(label)
    return ",".join(sorted(labels))


def test_licence_labels_equal_a_comparison_at_every_word(spark):
    rng = random.Random(21)
    texts = list(ODD_TEXTS)
    for _, notice, phrase in licenses.NOTICES:
        words = notice.split()
        changed = [w if rng.random() < 0.8 else rng.choice(WORDS) for w in words]
        texts += [notice, phrase.upper(), " ".join(changed), f"{sentence(rng, 5)} {notice} {' '.join(changed)}\n{phrase}", " ".join(words[1:])]
    got = {r.doc_id: r.labels for r in licenses.licence_labels(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [brute_force_labels(t) for t in texts]
    assert all(got[len(ODD_TEXTS) + 5 * i] for i in range(len(licenses.NOTICES)))


def held_out(column):
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scores = queries.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in scores)
    found = Counter((r.toxic, r.predicted) for r in scores)
    assert found[0, 1] <= 0.01 * (found[0, 0] + found[0, 1])
    assert found[1, 1] >= 0.85 * (found[1, 0] + found[1, 1]), found


def test_site_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = site_quality.quality_scores(docs, labels.where(~held_out("doc_id")))
    rows = scores.join(labels.where(held_out("doc_id")), "doc_id").select("quality", "score").collect()
    found = Counter((r.quality, r.score >= 0.5) for r in rows)
    assert found[1, False] <= 0.01 * (found[1, True] + found[1, False])
    assert found[0, True] <= 0.1 * (found[0, True] + found[0, False])


def test_a_document_has_no_say_in_the_record_of_its_own_site(spark):
    rng = random.Random(12)
    docs = frame(spark, [sentence(rng, 40) if i % 2 else "$$ XX " * 30 for i in range(40)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 2, F.concat(F.lit("alone"), "doc_id")).otherwise("shared"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    got = {r.doc_id: r for r in site_quality.quality_scores(docs, labels).collect()}
    mean = sum(r.text_score for r in got.values()) / len(got)
    assert got[0].text_score < 0.1 < 0.9 < got[1].text_score
    assert got[0].site_score == pytest.approx(mean) and got[1].site_score == pytest.approx(mean)


@pytest.mark.parametrize("operator", [toxicity.toxicity_scores, site_quality.quality_scores])
def test_classifiers_take_odd_rows_and_no_labels(spark, operator):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 0, 1)], "doc_id bigint, quality int, toxic int")
    docs = frame(spark, ODD_TEXTS)
    assert all(0 <= r.score <= 1 for r in operator(docs, labels).collect())
    assert operator(docs, labels.limit(0)).count() == len(ODD_TEXTS)
    assert operator(docs.limit(0), labels).count() == 0
