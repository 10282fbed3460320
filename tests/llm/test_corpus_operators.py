"""The corpus operators against plain computations on small rows that the tests make up."""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from outletflow.llm import jobs, language, mixing, near_duplicates, nearest_vectors, packing, page_text, private_data, quality, repeated_passages, toxicity
from outletflow.llm.scratch import written

SCHEMA = "doc_id bigint, text string, lang string, source string, row int, score string"
ODD_TEXTS = [None, "", "   ", "\n\n", "one", "a b c d", "é ü 你好 <|endoftext|>  x", "word " * 3000]


def sentence(rng, n, words=("alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa")):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows and passages, near copies, null columns, and columns named like internal ones."""
    rng = random.Random(5)
    passage, base = sentence(rng, 60), sentence(rng, 300)
    texts = [*ODD_TEXTS, base, base, base.replace("alpha", "omega", 3), passage, sentence(rng, 30) + " " + passage, passage + " " + sentence(rng, 50) + " " + passage]
    texts += [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s0", "s0", "s1", None]), i % 3, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def repeated(docs):
    """The same documents with a third of the rows twice and some ids missing."""
    return docs.union(docs.where("doc_id % 3 = 0")).withColumn("doc_id", F.when(F.col("doc_id") % 7 != 0, F.col("doc_id")))


OPERATORS = {
    "quality": quality.adaptive_quality,
    "mixing": mixing.mix_sources,
    "packing": packing.pack_documents,
    "private data": lambda d: private_data.pseudonymise(d, b"key", count="row"),
    "repeats": repeated_passages.remove_repeats,
    "near duplicates": near_duplicates.near_duplicate_classes,
    "language": lambda d: language.identify_language(d, {"en": b"alpha beta", "de": b"gamma delta"}),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d.withColumn("toxic", F.col("row") % 2))),
    "pages": lambda d: page_text.extract_pages(d, html="text", text="score"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_rows(docs, repeated, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    found = OPERATORS[name](repeated)
    if name == "packing":
        found = found.where("start = 0")
    assert found.count() == repeated.count()


def test_repeats_are_those_of_a_plain_scan(docs):
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    seen = set()
    for row in docs.orderBy("doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        assert (found[row.doc_id].n_words, found[row.doc_id].n_removed, found[row.doc_id].kept_text) == (len(words), sum(gone), " ".join(kept))


def test_difference_cover_has_every_difference():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_signatures_estimate_the_weighted_similarity():
    rng, errors = np.random.default_rng(0), []
    for _ in range(40):
        a, noise = rng.integers(0, 6, (2, 300))
        b = np.where(rng.random(300) < 0.8, a, noise)
        ids = rng.integers(0, 2**62, 300).astype(np.uint64)
        both = near_duplicates.bag_signatures(np.append(ids[a > 0], ids[b > 0]), np.append(a[a > 0], b[b > 0]).astype(float), np.array([(a > 0).sum(), (b > 0).sum()]), 256)
        errors.append((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.015


@pytest.mark.parametrize("rounds, elements", [(3, 2_000_000), (0, 2_000_000), (1, 3_000)])
def test_many_edited_copies_of_one_text(spark, monkeypatch, rounds, elements):
    """Classes equal those of a comparison of all pairs, with and without rounds before, and in one or many cells."""
    monkeypatch.setattr(near_duplicates, "CENTRE_ROUNDS", rounds)
    monkeypatch.setattr(near_duplicates, "ELEMENTS_PER_CELL", elements)
    rng = random.Random(5)
    original = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(250):
        words = list(original)
        for place in rng.sample(range(150), rng.randint(0, 9)):
            words[place] = f"x{rng.randrange(40)}"
        texts.append(" ".join(words))
    bags = [near_duplicates.packed_bag(t.encode()) for t in texts]
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for j in range(len(texts)):
        for i in range(j):
            if texts[i] == texts[j] or near_duplicates.bag_similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: root(i) for i in range(len(texts))}
    assert 20 < len({root(i) for i in range(len(texts))}) < 240


def test_edited_copies_meet_in_few_buckets(spark, monkeypatch):
    """Copies share most of their bands, but needn't be compared once for each."""
    seen, open_ = [], near_duplicates._open
    monkeypatch.setattr(near_duplicates, "_open", lambda places, labels: seen.append(places.count()) or open_(places, labels))
    texts = [" ".join(f"x{k}" if i == k else f"w{i}" for i in range(150)) for k in range(150)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.class_id for r in found.collect()} == {0}
    assert 150 <= seen[0] < 600


def test_merged_buckets_keep_all_pairs_and_add_few(spark):
    """Three buckets overlap, three have only the document with the most company in common."""
    buckets = {1: range(0, 9), 2: range(1, 10), 3: [*range(0, 5), *range(6, 10)], 4: range(20, 25), 5: [20, *range(30, 34)], 6: [20, *range(40, 44)]}
    rows = [(b, r, len(members)) for b, members in buckets.items() for r in members]
    places = spark.createDataFrame(rows, "bucket bigint, row bigint, size bigint")
    merged = near_duplicates._overlaps_merged(places, places.groupBy("row").agg(F.sum("size").alias("company")))
    found = defaultdict(set)
    for r in merged.collect():
        found[r.bucket].add(r.row)
    assert found == {1: set(range(10)), **{b: set(buckets[b]) for b in (4, 5, 6)}}


def test_links_of_a_cell_connect_what_is_alike():
    """Texts of different lengths with repeated words; some labels are shared from the start."""
    rng = random.Random(8)
    base = [f"w{i % 70}" for i in range(120)]
    texts = []
    for _ in range(120):
        words = list(base[: rng.randint(80, 120)])
        for place in rng.sample(range(80), rng.randint(0, 8)):
            words[place] = f"x{rng.randrange(9)}"
        texts.append(" ".join(words))
    bags = [near_duplicates.packed_bag(t.encode()) for t in texts]
    labels = np.arange(120) // 2
    links = near_duplicates._links_in_cell(pa.table({"label": labels, "bag": pa.array(bags, pa.binary())}), 0.8).to_pylist()
    expected, found = labels.copy(), labels.copy()
    for j in range(120):
        for i in range(j):
            if near_duplicates.bag_similarity(bags[i], bags[j]) >= 0.8:
                expected[expected == expected[j]] = expected[i]
    for link in links:
        found[found == found[link["src"] * 2]] = found[link["dst"] * 2]
    assert {tuple(np.flatnonzero(expected == x)) for x in expected} == {tuple(np.flatnonzero(found == x)) for x in found}
    assert len(links) == 60 - len(set(expected.tolist())) and 1 < len(set(expected.tolist())) < 50


def test_different_labels_meet_in_a_cell(spark, monkeypatch):
    """A class much larger than a cell isn't compared with itself, so its rows go to few cells."""
    monkeypatch.setattr(near_duplicates, "ELEMENTS_PER_CELL", 200)
    labels = [0] * 400 + [1, 1, 2] + list(range(3, 60))
    rows = [(7, i, label, bytearray(20)) for i, label in enumerate(labels)] + [(8, i, i, bytearray(4)) for i in range(5)]
    cells = defaultdict(set)
    for r in near_duplicates._in_cells(spark.createDataFrame(rows, "bucket int, row int, label int, bag binary")).collect():
        cells[r.bucket, r.i, r.j].add(r.row)
    met = {(a, b) for (bucket, _, _), found in cells.items() if bucket == 7 for a in found for b in found}
    assert all((a, b) in met for a, x in enumerate(labels) for b, y in enumerate(labels) if x != y)
    assert max(map(len, cells.values())) < 80 and sum(1 for found in cells.values() if 0 in found) <= 4
    assert [found for (bucket, _, _), found in cells.items() if bucket == 8] == [set(range(5))]


def test_near_duplicate_classes(spark):
    """A chain whose ends are less alike than its links, exact copies, and many near copies of one text."""
    rng = random.Random(2)
    words = sentence(rng, 400).split()
    chain = [" ".join(words[30 * k : 250 + 30 * k]) for k in range(4)]
    near = [" ".join(w if k != at else "new" for k, w in enumerate(words[:200])) + " end" for at in range(80)]
    texts = chain + [chain[0]] * 3 + near + [sentence(rng, 100) for _ in range(20)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), similarity=0.75)
    mine = {r.doc_id: r.class_id for r in found.collect()}
    bags = [Counter(zip(*(t.split()[k:] for k in range(5)), strict=False)) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if (a & b).total() >= 0.75 * (a | b).total():
                label = [label[j] if x == label[i] else x for x in label]
    classes = defaultdict(list)
    for i, x in enumerate(label):
        classes[x].append(i)
    assert mine == {i: min(members) for members in classes.values() for i in members}


def test_one_row_of_each_class_stays(spark):
    """Rows that occur twice, different texts with one id, and rows without an id."""
    rng = random.Random(6)
    a, b, c, d, e = (sentence(rng, 60) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (None, e), (4, e), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = [(1, a), (2, b), (3, c), (None, d), (4, e), (None, None), (None, None)]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)
    assert kept.columns == docs.columns


def test_mix_takes_the_target_of_each_source(docs):
    rows = mixing.mix_sources(docs).collect()
    assert rows and sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    assert all(abs(taken[r.source] - r.target) < 1 for r in rows)
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    words = Counter()
    for r in copies.collect():
        words[r.source] += len((r.text or "").encode().split())
    assert +words == +taken


def test_water_filling():
    sizes, weights = {"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}
    targets = mixing.fill_targets(sizes, weights, 315)
    assert targets == {"a": 20, "b": pytest.approx(295 / 3), "c": pytest.approx(590 / 3)}
    assert mixing.fill_targets(sizes, weights, 1000) == {"a": 20, "b": 200, "c": 200}


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in docs.collect():
        ids, at = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for p in sorted(pieces[row.doc_id], key=lambda p: p.start):
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(ids[at : at + p.length].tobytes()), len(ids))
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024


def test_copies_are_encoded_once_and_few_rows_at_a_time():
    encoded = []

    def encode(text):
        encoded.append(text)
        return np.arange(1, 1 + len(text), dtype="<u4").tobytes()

    texts = ["abc", "abc", None, "", "abcde"] * 200
    batch = pa.RecordBatch.from_pydict({"id": range(1000), "text": texts, "copy_id": range(1000)})
    cut = list(packing.cut_documents([batch], encode, 4, with_ids=True))
    assert max(len(set(b["id"].to_pylist())) for b in cut) == packing.ROWS_AT_ONCE
    assert encoded == ["abc", "", "abcde"] * 200
    rows = pa.Table.from_batches(cut).to_pylist()
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in rows[:6]]
    assert [(r["id"], r["start"]) for r in rows[:6]] == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (4, 4)]
    assert ids == [[1, 2, 3, 0], [1, 2, 3, 0], [0], [0], [1, 2, 3, 4], [5, 0]]


def test_quality_counts(docs):
    for r in quality.adaptive_quality(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words)) and not (r.base_failed and r.kept)


@pytest.mark.parametrize("share", [0.3, 0.4])
def test_junk_does_not_set_the_standard_of_its_source(spark, share):
    """Made-up documents; a part of one source is full of symbols."""
    rng = random.Random(9)
    rows = []
    for i in range(900):
        source, words = f"s{i % 3}", sentence(rng, 60)
        junk = source == "s1" and i // 3 < 300 * share
        rows.append((i, words.replace(" ", " $#* ") if junk else words, "en", source, junk))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, junk boolean")
    kept = quality.adaptive_quality(docs).where("kept").join(docs.select("doc_id", "junk"), "doc_id")
    assert Counter(r.junk for r in kept.collect()) == {False: 900 - int(300 * share)}


def test_sources_have_their_own_standard(spark):
    """The same text is usual in a source with much punctuation and unusual in others."""
    rng = random.Random(12)
    rows = []
    for i in range(1200):
        source = i % 4
        most = (4, 20, 5, 6)[source]  # punctuation marks a document, of 60 words
        words = sentence(rng, 60).split()
        for at in rng.sample(range(60), rng.randint(0, most)):
            words[at] += "!"
        rows.append((i, " ".join(words), "en", f"s{source}"))
    same = " ".join(w + "!" * (k < 50) for k, w in enumerate(sentence(rng, 60).split()))
    rows += [(2000 + source, same, "en", f"s{source}") for source in range(4)]
    found = {r.doc_id: r.kept for r in quality.adaptive_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert [found.pop(2000 + source) for source in range(4)] == [False, True, False, False]
    assert all(found.values())


def test_spellings_of_a_phone_number_stay_linked():
    # Made-up numbers.
    for spellings in (("+1 017 555 7713", "+10175557713", "+1 (017) 555-7713"), ("+49 30 1234567", "+49301234567"), ("+420 601 123 456", "+420601123456")):
        hidden = {re.sub(r"\D", "", private_data.hide_values(s, b"key")[0]) for s in spellings}
        assert len(hidden) == 1 and hidden != {re.sub(r"\D", "", spellings[0])}


def test_long_words_and_deep_pages_take_linear_time():
    """Quadratic work would take minutes on each of these made-up texts."""
    begun = time.monotonic()
    for text in ("a" * 1_000_000 + " 1", "a-" * 500_000 + " 1", "a1B2" * 250_000, "a" * 1_000_000 + "@x.example", " " * 2_000_000 + "1"):
        assert len(private_data.hide_values(text, b"key")[0]) == len(text)
    assert page_text.page_text("<div>" * 100_000 + "deep") == "deep"
    assert page_text.page_text("<p><table><tr><td>" + "<div>" * 50_000 + "deep") == "deep"
    assert time.monotonic() - begun < 100


def test_long_secrets_are_permuted_in_parts():
    values = {"".join(random.Random(i).choices("abc123", k=150)) for i in range(300)}
    hidden = {private_data.permute_long(v, b"key") for v in values}
    assert len(hidden) == len(values) and not hidden & values and {len(h) for h in hidden} == {150}


def test_pseudonyms_keep_format_and_links():
    # Made-up personal data.
    text = "mail ann.lee7@shop.example.org or +1 (017) 555-7713, card 4111 1111 1111 1111, 10.0.3.255, 2020-02-29, 1.2.2021, DE89 3704 0044 0532 0130 00"
    hidden, count = private_data.hide_values(text, b"key")
    assert count == 7 and hidden == private_data.hide_values(text, b"key")[0] != private_data.hide_values(text, b"other")[0]
    assert not set(re.findall(r"[\d.@-]{5,}", text)) & set(re.findall(r"[\d.@-]{5,}", hidden))
    assert private_data.passes_luhn(re.search(r"card ([\d ]+),", hidden)[1]) and private_data.passes_iban(re.search(r"DE[\d ]+$", hidden)[0])
    assert sorted(private_data.permute(n, 700, b"key") for n in range(700)) == list(range(700))
    assert private_data.hide_values("version 2.0, 99.99.2020 and 300.1.1.1", b"key")[1] == 0


def test_account_numbers_before_other_words():
    """Made-up and sample account numbers, followed by words and other numbers."""
    for number in ("AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "SE45 5000 0000 0583 9825 7466", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"):
        for form in (number, number.replace(" ", "")):
            for before, after in (("", " BIC GIBAATWW"), ("PO12 ", " 2024"), ("", " ABCD 1234 X"), ("", "")):
                hidden, count = private_data.hide_values(before + form + after, b"key")
                changed = hidden[len(before) : len(hidden) - len(after)]
                assert count == 1 and hidden == before + changed + after and changed != form
                assert len(changed) == len(form) and private_data.passes_iban(changed)
    card = "4111 1111 1111 1111"
    assert card not in private_data.hide_values(f"AB12 {card}", b"key")[0]
    assert private_data.hide_values("AT61 1904 3002 3457 3201 ann@shop.example.org", b"key")[1] == 2


def test_page_layout():
    html = """<title>no</title><p>Some <b>bold</b> text<p hidden>no<p>A&amp;B<br>next<ul><li>one<li>two</ul><script>no</script>
    <table><tr><th>name<th>n<tr><td>apple<td>3</table><div style="display: none">no</div>"""
    assert page_text.page_text(html) == "Some bold text\n\nA&B\nnext\n\n- one\n- two\n\nname   n\napple  3"
    assert page_text.page_text(None) == page_text.page_text("") == ""
    assert "deep" in page_text.page_text("<div>" * 5000 + "deep")


def test_merged_cells_keep_the_columns():
    html = """<table><tr><th rowspan=2>name<th colspan=2>size<th>n<tr><td>w<td>h<td>q<tr><td>apple<td>3<td>44<td>x</table>"""
    assert page_text.page_text(html) == "name   size   n\n       w  h   q\napple  3  44  x"
    assert page_text.page_text("<table><tr><td colspan=9999999>a<td>b<tr><td rowspan=0>c<td colspan=x>d</table>") == "a     b\nc  d"


def test_closed_details_and_text_fields():
    html = "<details><summary>More</summary>no<p>no</details><textarea>typed</textarea><details open><summary>Less</summary>shown</details>"
    assert page_text.page_text(html) == "More\ntyped\nLess\nshown"


def test_pages_without_head_end_or_body_tags():
    for start in ("<html><head><title>T</title>", "<head>\n<meta charset=utf-8><style>p {}</style>\n", "<head><title>T</title></head>", "<head><script>1</script><body>"):
        assert page_text.page_text(start + "<p>Text<p>More") == "Text\n\nMore"
        assert page_text.page_text(start + "Text <b>more</b>") == "Text more"
    assert page_text.page_text("<head><title>T</title><noscript><p>no</noscript><link rel=x></head><body>Text") == "Text"


def test_language_and_toxicity_on_held_out_rows(spark):
    """Two made-up languages, and made-up insults."""
    rng = random.Random(3)
    kinds = {"aa": ("schon", "wieder", "nicht", "immer"), "bb": ("toujours", "encore", "jamais", "souvent")}
    rows = [(i, " ".join(rng.choices(kinds[k], k=40)) + " " + rng.choice(["blockhead", "numbskull"] if i % 5 == 0 else ["table", "window"]), k, int(i % 5 == 0)) for i in range(400) for k in kinds]
    data = spark.createDataFrame(rows, "doc_id int, text string, lang string, toxic int")
    fit, test = data.where("doc_id % 4 != 2"), data.where("doc_id % 4 = 2")
    found = language.identify_language(test, language.learn_dictionaries(fit)).join(test.select("doc_id").distinct(), "doc_id").collect()
    assert Counter(r.lang_pred for r in found) == {"aa": 100, "bb": 100}
    assert [r.lang_pred for r in language.identify_language(spark.createDataFrame([(1, "12 !"), (2, None), (3, "½ ²")], "doc_id int, text string"), {"aa": b"x"}).collect()] == ["und"] * 3
    scored = toxicity.score_toxicity(test, toxicity.fit_toxicity(fit))
    assert scored.where("(score >= 0.3) != (toxic = 1)").isEmpty()


def test_languages_are_learned_behind_a_common_header(spark):
    """Two made-up languages; all texts start with the same words of the first, and half of them are copies."""
    rng = random.Random(4)
    kinds = {"aa": ("schon", "wieder", "nicht", "immer"), "bb": ("toujours", "encore", "jamais", "souvent")}
    header = " ".join(rng.choices(kinds["aa"], k=200))
    texts = {k: [" ".join(rng.choices(words, k=2000)) for _ in range(20)] for k, words in kinds.items()}
    rows = [(f"{header} {t}", k) for k in kinds for t in texts[k] + texts[k][:1] * 20]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"), samples=10)
    assert learned["bb"].count(b"jamais") > 100 and learned["aa"].count(b"jamais") == 0
    assert len(learned["bb"]) > 9_000


def test_nearest_vectors_match_a_full_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:300] = vectors[100]  # a third of all rows are equal
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0]), (None, [1.0] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    data = spark.createDataFrame(rows + rows[:50] + odd, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(data, data.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)).tolist() if i != q][:20]
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 600
    assert nearest_vectors.nearest_vectors(data.limit(0), data).count() == 0
    few = data.where("vec_id < 5").distinct()
    assert nearest_vectors.nearest_vectors(few, few).count() == 20


def test_nearest_vectors_among_hundreds_of_lists(spark):
    """Vectors without clusters, whose neighbours are spread over many lists."""
    vectors = np.random.default_rng(4).normal(size=(16_400, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    data = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = defaultdict(set)
    for r in nearest_vectors.nearest_vectors(data, data.where("vec_id % 164 = 0"), list_size=8).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, len(vectors), 164):
        best = np.argsort(-(vectors @ vectors[q]), kind="stable")
        hits += len(found[q] & set(best[best != q][:20].tolist()))
    assert hits >= 0.9 * 20 * 100


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name


def test_pipeline_result_holds_every_mixed_text(spark, data_dir):
    from tokenizers import Tokenizer

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    copies = defaultdict(list)
    for piece in corpus_pipeline.run(spark, folder).orderBy("copy_id", "start").collect():
        copies[piece.doc_id, piece.copy_id] += piece.ids
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rebuilt = Counter((doc_id, tokenizer.decode(ids[:-1], skip_special_tokens=False)) for (doc_id, _), ids in copies.items())
    assert all(ids[-1] == packing.END_OF_DOCUMENT for ids in copies.values())
    assert rebuilt == Counter((r.doc_id, r.text or "") for r in docs.collect()) and max(Counter(d for d, _ in copies).values()) == 2


def test_long_white_space_is_encoded():
    encode = packing.document_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    few, many = (np.frombuffer(encode("a" + " " * n + "b"), "<u4") for n in (1_000, 1_000_000))
    assert few[0] == many[0] and few[-1] == many[-1] and len(many) > len(few)


def test_key_of_the_session(spark):
    first = jobs.pseudonym_key(spark)
    assert first == jobs.pseudonym_key(spark)
    spark.conf.set(jobs.KEY_SETTING, "made up for this test")
    try:
        assert first != jobs.pseudonym_key(spark) == jobs.pseudonym_key(spark)
    finally:
        spark.conf.unset(jobs.KEY_SETTING)
