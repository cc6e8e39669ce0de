"""Text statistics and perplexity bands against a plain count, and on planted nonsense."""

import math
import random
import re
from collections import Counter

from curbside.llm import quality
from curbside.llm.quality import keep_good_documents, quality_verdicts
from curbside.llm.scratch import Scratch
from tests.llm.samples import ODD_TEXTS, odd_documents, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)


def statistics(df):
    return [tuple(r)[:7] for r in df.orderBy("doc_id").collect()]


def test_statistics_equal_a_plain_count(spark):
    found = statistics(quality_verdicts(table(spark, ODD_TEXTS)))
    assert found == [(i, *plain_statistics(t)) for i, t in enumerate(ODD_TEXTS)]


def test_statistics_of_stored_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = statistics(quality_verdicts(docs))
    assert len(found) == docs.count() and all(r[1:] == plain_statistics(texts[r[0]]) for r in found)


def test_nonsense_is_rejected_and_clean_text_stays(spark):
    pick = random.Random(4)
    noise = ["".join(pick.choices("qxzjkvwpy0123456789;:!", k=7)) for _ in range(200)]
    texts = [prose(s, 150) for s in range(120)] + [" ".join(noise)]
    kept = {r.doc_id for r in keep_good_documents(table(spark, texts)).collect()}
    assert 120 not in kept and len(kept) >= 115


def test_long_clean_text_with_many_near_copies_stays(spark):
    """Each copy has another word somewhere."""
    long, copies = prose(900, 900).split(" "), []
    for seed in range(40):
        pick, words = random.Random(seed), list(long)
        words[pick.randrange(len(words))] = pick.choice(long)
        copies.append(" ".join(words))
    texts = [prose(s, 150) for s in range(600)] + [" ".join(long)] + copies
    kept = {r.doc_id for r in keep_good_documents(table(spark, texts)).collect()}
    assert kept >= set(range(600, len(texts)))


def test_kept_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs).isEmpty()
    assert quality_verdicts(docs).count() == docs.count()
    assert quality_verdicts(docs.limit(0)).isEmpty() and keep_good_documents(docs.limit(0)).isEmpty()


def test_sequences_of_distinct_sentences_are_counted(spark, monkeypatch):
    """Each sentence counts once per language, with the four characters before it."""
    monkeypatch.setattr(quality, "_BUCKET_BYTES", 2_000)
    texts = [prose(s % 9, 40) + " Ünï çödé 你好. " + prose(s % 4, 20) for s in range(30)] + ["", None, "...", "ab. cd", "好。好. 好"]
    langs = [("en", "fr", None)[i % 3] for i in range(len(texts))]
    sentences = set()
    for text, lang in zip(texts, langs):
        data, start = (text or "").encode(), 0
        ends = [i + 1 for i in range(3, len(data)) if data[i] in b".!?\n" and not any(x in b".!?\n" for x in data[i - 3:i])]
        for end in sorted({*ends, len(data)} - {0}):
            sentences.add((lang or "", "\n" * 4 + data[:start].decode() if start < 16 else data[:start].decode()[-4:], data[start:end].decode()))
            start = end
    expected = Counter()
    for lang, before, text in {(x, b[-4:], t) for x, b, t in sentences if t}:
        for i in range(len(text)):
            codes = [ord(c) for c in (before + text)[i:i + 5]]
            codes = [48 if 48 <= c <= 57 else c if c < 2048 else 2048 + c % 2048 for c in codes]
            expected[lang, sum(c << 12 * (4 - k) for k, c in enumerate(codes))] += 1
    with Scratch(spark) as scratch:
        found = {(r.lang, r.seq): r.n for r in quality.sequence_counts(table(spark, texts, langs), scratch).where("size = 5").collect()}
    assert found == expected


def plain_probabilities(counts):
    """Modified Kneser-Ney probabilities of one language's sequences, from {(size, seq): n}."""
    taken = {}
    for size in range(1, 6):
        n = [sum(1 for (s, _), c in counts.items() if s == size and c == k) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        taken[size] = [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3)] if n[1] and n[2] and n[3] else [0.5] * 3
    total, rest = Counter(), Counter()
    for (size, seq), n in counts.items():
        total[size, seq >> 12] += n
        rest[size, seq >> 12] += taken[size][min(n, 3) - 1]

    def probability(size, seq):
        if size == 0:
            return 1 / 4096
        n, context = counts[size, seq], (size, seq >> 12)
        shorter = probability(size - 1, seq & ((1 << 12 * (size - 1)) - 1))
        return (n - taken[size][min(n, 3) - 1] + rest[context] * shorter) / total[context]
    return probability


def test_every_sequence_counts_whatever_is_held_in_memory(spark, monkeypatch):
    """Rare sequences have their own probability too, in small languages as well."""
    texts = [prose(s, 40) for s in range(60)] + [prose(99, 30).upper() + " Ünï çödé"] * 2 + ["", None]
    langs = [("en", "fr")[i % 7 == 0] for i in range(60)] + [None, "", None, "en"]
    docs = table(spark, texts, langs)
    with Scratch(spark) as scratch:
        counts = {}
        for r in quality.sequence_counts(docs, scratch).collect():
            counts.setdefault(r.lang, {})[r.size, r.seq] = r.n
    models = {lang: plain_probabilities(c) for lang, c in counts.items()}
    expected = {}
    for i, (text, lang) in enumerate(zip(texts, langs)):
        codes = [10] * 4 + [ord(c) for c in text or ""]
        logs = [math.log(models[lang or ""](5, sum(c << 12 * (4 - k) for k, c in enumerate(codes[at:at + 5])))) for at in range(len(codes) - 4)]
        expected[i] = math.exp(-sum(logs) / max(len(logs), 1))
    for held in (1 << 22, 300, 1):
        monkeypatch.setattr(quality, "MAX_HELD_SEQUENCES", held)
        found = {r.doc_id: r.perplexity for r in quality_verdicts(docs).collect()}
        assert found.keys() == expected.keys() and all(math.isclose(found[i], expected[i], rel_tol=1e-5) for i in found)


def test_kept_documents_do_not_depend_on_the_held_sequences(spark, monkeypatch):
    """Repeated rows and keys each get the likelihood of their own text."""
    texts = [prose(s, 60 + s) for s in range(40)] + ["".join(random.Random(5).choices("qxzjkvwpy; ", k=900))]
    docs = table(spark, texts)
    docs = docs.union(docs.where("doc_id < 9")).union(docs.selectExpr("doc_id % 5", "text", "null", "source", "n_chars"))
    kept = sorted(map(str, keep_good_documents(docs).collect()))
    monkeypatch.setattr(quality, "MAX_HELD_SEQUENCES", 100)
    assert 0 < len(kept) < docs.count() and sorted(map(str, keep_good_documents(docs).collect())) == kept
