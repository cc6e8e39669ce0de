"""Repeated passages and repeated lines: plain comparisons and planted cases."""

import itertools
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from curbside.llm import fuzzy_lines
from curbside.llm.fuzzy_lines import repeated_lines, without_repeated_lines
from curbside.llm.repeated_passages import repeated_passages
from tests.llm.samples import ODD_TEXTS, odd_documents, prose, table


def test_shared_passage_is_found_at_its_place(spark):
    passage = prose(50, 60)
    texts = [prose(1, 80) + "\n" + passage, prose(2, 80), "été " + prose(3, 40) + "\n" + passage.upper() + "\n" + prose(4, 40), passage]
    found = {r.doc_id: r for r in repeated_passages(table(spark, texts)).collect()}
    assert set(found) == {2, 3}
    assert texts[2][found[2].start:found[2].end] == passage.upper()
    assert texts[3][found[3].start:found[3].end] == passage
    assert found[2].kept_doc_id == found[3].kept_doc_id == 0 and found[3].n_words == 60


def test_short_shared_phrases_stay(spark):
    texts = [prose(s, 80) + "\nAll rights are kept by us." for s in range(5)]
    assert repeated_passages(table(spark, texts)).isEmpty()


def plain_passages(texts):
    units = []
    for doc, text in enumerate(texts):
        words, here = [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")], []
        for k, (start, end, word) in enumerate(words):
            if not k or "\n" in text[words[k - 1][1]:start] or words[k - 1][2][-1] in ".!?":
                here.append([start, end, []])
            here[-1][1] = end
            here[-1][2].append(re.sub("[A-Z]", lambda m: m[0].lower(), word))
        units.append(here)
    first, out = {}, set()
    for doc, here in enumerate(units):
        kept = [first.setdefault(tuple(words), (doc, k)) for k, (_, _, words) in enumerate(here)]
        run = []
        for k in range(len(here) + 1):
            if k < len(here) and kept[k] != (doc, k):
                run.append(k)
                continue
            if sum(len(here[i][2]) for i in run) >= 25:
                for source, same in itertools.groupby(run, lambda i: kept[i][0]):
                    same = list(same)
                    out.add((doc, here[same[0]][0], here[same[-1]][1], sum(len(here[i][2]) for i in same), source))
            run = []
    return out


def test_passages_equal_a_plain_search(spark, small):
    """New words between repeated ones stay, and each passage names the document that has it first."""
    one, two = " ".join(prose(1, 30, 30).split()), " ".join(prose(2, 30, 30).split())
    texts = [one, two, f"{one} Pay 900. {one}", f"{one} {two}\nOk. {two}", f"New. {one.upper()}", "Ok. Ok. Ok.", None, "", *ODD_TEXTS]
    stored = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").select("text").collect()]
    for some in (texts, stored):
        docs = table(spark, some)
        found = {tuple(r) for r in repeated_passages(docs).select("doc_id", "start", "end", "n_words", "kept_doc_id").collect()}
        assert found == plain_passages(some) and found


def normal(line):
    return re.sub(r"[\W\d_]+", " ", line.lower()).strip()


def simhash(line):
    hashes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in line.split(" ")]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_repeats(texts):
    lines = [(d, k, normal(x)) for d, t in enumerate(texts) for k, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if len(x[2].split(" ")) >= 5]
    sims, group = [simhash(x[2]) for x in lines], list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if group[i] != group[j] and (sims[i] ^ sims[j]).bit_count() <= 3 and edits(a[2], b[2]) <= max(len(a[2]), len(b[2])) // 10:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {(*lines[i][:2], *lines[g][:2]) for i, g in enumerate(group) if i != g}


def test_lines_equal_a_comparison_of_all_pairs(spark):
    long = " ".join(prose(9, 90).replace("\n", " ").split())
    texts = [prose(s, 60) for s in range(6)] + [prose(2, 36), "1. " + long, long.replace("ba", "bo", 1) + "!", long + " zz", long + " zz ce", None, "a b c d"]
    for k in range(40):
        words = long.split()
        words[k] = words[k] + "x"
        texts.append(" ".join(words) + "\n" + prose(3, 12))
    found = {tuple(r) for r in repeated_lines(table(spark, texts)).collect()}
    assert found == plain_repeats(texts) and len(found) > 40


def test_lines_of_other_lengths_are_not_paired(spark, monkeypatch):
    """A frequent word gives many lines one hash; only those of similar length are compared by edits."""
    compared = []

    def near(pairs, *rest):
        compared.extend(pairs.collect())
        return compare(pairs, *rest)

    compare = fuzzy_lines._near
    monkeypatch.setattr(fuzzy_lines, "_near", near)
    texts = [" ".join(["the"] * n + prose(n, 3).split()) for n in (10, 20, 40, 80, 160)]
    texts.append(texts[4] + " the")
    found = {tuple(r) for r in repeated_lines(table(spark, texts)).collect()}
    assert found == plain_repeats(texts) == {(5, 0, 4, 0)}
    assert len({frozenset(p) for p in compared}) == 1


def test_majorities_of_short_and_very_long_runs(spark):
    hashes = np.random.RandomState(3).randint(-2**63, 2**63 - 1, 70_200, dtype=np.int64)
    runs = np.split(hashes, [1, 3, 100, 70_100])
    table = spark.createDataFrame([(i, run.tolist()) for i, run in enumerate(runs)], "run int, hashes array<long>")
    for counters, longest in ((2, 70_000), (4, 100)):
        some = table.where(F.size("hashes") <= longest).select("run", F.explode("hashes").alias("hash"))
        sims = {r.run: r.sim for r in fuzzy_lines.majorities(some, "hash", counters).collect()}
        assert set(sims) == {i for i, run in enumerate(runs) if len(run) <= longest}
        for i, sim in sims.items():
            assert all((sim >> k & 1) == (2 * np.count_nonzero(runs[i] >> k & 1) > len(runs[i])) for k in range(64))


def test_lines_are_found_without_python_workers(spark):
    """The hashes of lines are counted by Spark, those of very long lines too."""
    long = " ".join(prose(7, 17_000, 17_000).split())
    docs = table(spark, [long, "1. " + long, prose(1, 24)])
    plan = fuzzy_lines._hashed_lines(docs)._jdf.queryExecution().toString()
    assert "InArrow" not in plan and "Python" not in plan
    assert {tuple(r) for r in repeated_lines(docs).collect()} == {(1, 0, 0, 0)}


def test_text_without_repeated_lines(spark):
    line = "this very line is in many texts of this table"
    docs = table(spark, [f"{prose(1, 24)}\n{line}", f"{line}\n{prose(2, 24)}", line, None, ""])
    kept = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert kept[0].text.endswith(line) and kept[1].text == prose(2, 24) and kept[1].n_chars == len(prose(2, 24))
    assert set(kept) == {0, 1, 3, 4}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    repeated_passages(docs).collect()
    repeated_lines(docs).collect()
    assert without_repeated_lines(docs).columns == docs.columns
    for find in (repeated_passages, repeated_lines, without_repeated_lines):
        assert find(docs.limit(0)).isEmpty()
