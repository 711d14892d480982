"""Each operator against a plain-Python version, on small rows. All texts are made up; the card
number, mail address and token aren't real."""

import collections
import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ratewatch.llm import (
    chat_format, decontamination, host_quality, lattice_lm, near_duplicates, pseudonyms, quality_model, source_mix,
    token_prefixes, web_archives,
)
from ratewatch.llm.components import connect

_WORD = re.compile(r"[^ \t-\r]+")
_SCHEMA = "doc_id long, text string, source string, verdict string, hits int, size int"


def _texts():
    rng = random.Random(4)
    words = [a + b for a in ("ka", "lo", "Mi", "né", "tu") for b in ("", "ra", "so.", "ti", "日本")]
    base = [" ".join(rng.choices(words, k=n)) for n in (1, 3, 5, 30, 60, 120, 400)]
    near = [" ".join(w if i % 40 else "new" for i, w in enumerate(t.split(), 1)) for t in base[3:]]
    lines = "\n".join(["same old line here"] * 9 + ["", " \t", "another one\r"])
    return [None, "", " \n ", *base, *near, base[4], base[4], lines, "x" * 70_000, "%% $$ ## ok " * 9, *base[:3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"h{i % 2}", "old", 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, _SCHEMA).repartition(3)


def test_text_counts_and_verdicts(docs):
    for row in host_quality.judge_documents(docs).collect():
        words = _WORD.findall(row.text or "")
        lines = [x for x in (row.text or "").split("\n") if _WORD.search(x)]
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        v = row.verdict
        assert (v.n_words, v.word_chars, v.n_dup_lines, v.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert v.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (v.kept and v.base_failed)


def test_small_hosts_are_judged_with_caution(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(good, "big")] * 95 + [(bad, "big")] * 5 + [(bad, "small")] + [(bad, "spam")] * 50
    rates = {r.host: r.rate for r in host_quality.host_rates(spark.createDataFrame(rows, "text string, source string"), "text", "source").collect()}
    assert abs(rates["big"] - 0.05) < 0.03 and rates["spam"] > 0.9 and rates["small"] < rates["spam"]


def test_one_repeated_line_does_not_reject_a_text(spark):
    title, body = "a short title", " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"{title}\n{body}\n{title}", "a"), (2, f"{body}\n{body}", "a")]
    judged = host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: (r.verdict.kept, "dup_lines" in r.verdict.failed_rules) for r in judged.collect()} == {1: (True, False), 2: (False, True)}


def test_hosts_far_better_than_the_others_are_trusted(spark):
    good, odd, bad = " ".join(f"w{i}" for i in range(30)), "%% $$ ## " + " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(t, h) for h in "abcde" for t in [good] * 80 + [bad] * 19 + [odd]] + [(good, "best")] * 198 + [(odd, "best")] * 2
    judged = host_quality.judge_documents(spark.createDataFrame(rows, "text string, source string"))
    assert {(r.source, r.verdict.kept) for r in judged.where(F.col("text") == odd).collect()} == {
        ("best", True), *[(h, False) for h in "abcde"]}


@pytest.mark.parametrize("block_words", [250_000, 20])
def test_benchmark_passages(spark, docs, block_words):
    texts = _texts()
    items = [(1, " ".join(texts[7].split()[5:40])), (2, texts[4]), (2, texts[4]), (3, None), (4, "..."), (10, texts[8]), (None, texts[8])]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for name, text in items:
        words = pattern.findall((text or "").lower())
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[i:i + 13])].add(None if name is None else str(name))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.find_benchmark_text(docs, benchmark, into="hits", block_words=block_words).collect():
        words, hit, names = pattern.findall((row.text or "").lower()), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    names |= found
        assert (row.hits.n_words, row.hits.n_hit, row.hits["items"]) == (
            len(words), len(hit), sorted(names, key=lambda n: (n is None, n)))
        assert row.hits.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_cut_passages(spark):
    spans = F.array(*[F.struct(F.lit(a).cast("long").alias("begin"), F.lit(b).cast("long").alias("end")) for a, b in ((0, 2), (4, 5))])
    assert spark.range(1).select(decontamination.without_spans(F.lit("éabcdef"), spans)).first()[0] == "bcef"


def test_near_copies(docs):
    sets = {}
    for row in docs.collect():
        words = _WORD.findall((row.text or "").replace("M", "m"))
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    place = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    place[a] = place[b] = min(place[a], place[b])
    got = {r.doc_id: (r.copies.n_shingles, r.copies.component) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), place[i]) for i, s in sets.items()}


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 101)], "a long, b long")
    assert {(r.node, r.component) for r in connect(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_tokens_of_every_prefix():
    path = token_prefixes.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n a", "<s> </s>", *("".join(rng.choices("the in ▁\n.é日1", k=30)) for _ in range(200))]
    counts, bounds = token_prefixes.PrefixCounter(path).prefixes(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert counts[a:b].tolist() == [len(library.encode(text[:i + 1])) for i in range(len(text or ""))]


def test_longest_prefix_within_budget(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=token_prefixes.model_path())
    for row in token_prefixes.count_tokens(docs.where("length(text) < 500 or text is null"), 20).collect():
        sizes = [len(library.encode((row.text or "")[:i])) for i in range(len(row.text or "") + 1)]
        assert (row.tokens.n_tokens, row.tokens.fit_chars) == (sizes[-1], max(i for i, n in enumerate(sizes) if n <= 20))


def test_lattice_sums_all_segmentations():
    pieces = {"▁": -1.0, "a": -1.5, "b": -2.0, "ab": -1.2, "▁a": -0.7}
    ways = [-1.0 - 1.5 - 2.0, -1.0 - 1.2, -0.7 - 2.0]
    expected = sum(pow(2.718281828459045, x) for x in ways)
    lattice = lattice_lm.Lattice(pieces, -9.0, 0, 0)
    assert abs(pow(2.718281828459045, lattice.segmentations("▁ab")) - expected) < 1e-9
    assert abs(lattice.segmentations("▁日b") - (-1.0 - 27.0 - 2.0)) < 1e-9


def test_likelihood_counts(docs):
    rows = {r.doc_id: _WORD.findall((r.text or "").replace("M", "m")) for r in docs.collect()}
    counts = collections.Counter(w for i, ws in rows.items() if i % 3 for w in ws)
    ends = sum(1 for i in rows if i % 3)
    scored = lattice_lm.score_documents(docs, F.col("doc_id") % 3 != 0, frequent_words=4).collect()
    assert len(scored) == len(rows)
    for row in scored:
        found = row.likelihood
        assert (found.n_tokens, found.n_known, found.train_tokens) == (
            len(rows[row.doc_id]) + 1, sum(w in counts for w in rows[row.doc_id]) + 1, sum(counts.values()) + ends)
        assert found.score < 0


def test_pseudonyms():
    p = pseudonyms.Permutation(b"test key")
    for size in (2, 7, 100, 1000):
        moved = [p.move("x", i, size) for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(i != m for i, m in enumerate(moved))
    text = 'a.b1@mail.example.com 4111 1111 1111 1111 4111111111111112 2024-02-29 2024-02-30 token = "0123456789abcdef0123"'
    new, found = pseudonyms.replace_all(text, p)
    assert found == ["email", "secret", "card", "date"] and len(new) == len(text)
    assert "4111111111111112" in new and "2024-02-30" in new and "2024-02-29" not in new
    digits = re.sub(r"\D", "", new.split("com ")[1][:19])
    assert pseudonyms.check_digit(digits[:-1]) == digits[-1]
    assert pseudonyms.replace_all(text.upper(), p)[0].split()[0] == new.upper().split()[0]


@pytest.mark.parametrize("kind, value", [  # all made up
    ("date", "25/12/1980"), ("date", "12/25/1980"), ("date", "25.12.1980"), ("date", "12-25-1980"),
    *[("phone", n) for n in (
        "+1 (415) 555-2671", "(415) 555-2671", "415-555-2671", "1-415-555-2671", "+33 1 23 45 67 89", "+34 612 34 56 78",
        "+91 98765 43210", "+44 (0)20 7946 0958", "612 34 56 78", "01 23 45 67 89", "0123456789", "020 7946 0958",
        "(0171) 1234567", "0171/1234567", "044 668 18 00")],
])
def test_common_forms_are_replaced(kind, value):
    new, found = pseudonyms.replace_all(f"on {value}, or", pseudonyms.Permutation(b"test key"))
    assert found == [kind] and value not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"on {value}, or")
    assert pseudonyms.replace_all(new, pseudonyms.Permutation(b"other key"))[1] == [kind]


def test_cards_stay_valid_whatever_their_groups_look_like():
    for n in range(60):  # with some keys a group starts like a phone number
        new, found = pseudonyms.replace_all("4111 1111 1111 1111", pseudonyms.Permutation(b"%d" % n))
        digits = new.replace(" ", "")
        assert found == ["card"] and pseudonyms.check_digit(digits[:-1]) == digits[-1] and len(new) == 19


def test_bank_accounts_stay_valid():
    p = pseudonyms.Permutation(b"test key")
    for value in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19"):  # from examples
        new, found = pseudonyms.replace_all(f"to {value} THIS WEEK, call +1 (415) 555-2671", p)
        account = new[3:3 + len(value)]
        assert found == ["iban", "phone"] and account != value and account[:2] == value[:2] and " THIS WEEK, call +1 (" in new
        assert int("".join(str(int(c, 36)) for c in (account[4:] + account[:4]).replace(" ", ""))) % 97 == 1
        assert [c == " " for c in account] == [c == " " for c in value]


def test_short_dates_and_times():
    p = pseudonyms.Permutation(b"test key")
    new, found = pseudonyms.replace_all("born 1/5/1980 or 01/05/1980, seen 1980-01-05T10:00:00Z", p)
    assert found == ["date"] * 3 and new.endswith("T10:00:00Z")
    numbers = [int(x) for x in re.findall(r"\d+", new)]
    assert numbers[:3] == numbers[3:6] == [numbers[7], numbers[8], numbers[6]] != [1, 5, 1980]


def test_other_numbers_stay():
    p = pseudonyms.Permutation(b"test key")
    for text in ("ISBN 0471958697", "isbn-10: 0-471-95869-7", "DE88 3704 0044 0532 0130 00", "7536784127813050", "31/31/1980", "1 234 567 890", "0.123456789", "978-0-306-40615-7", "4111 1111 1111 1112", "1914-1918", "12 34 56"):
        assert pseudonyms.replace_all(text, p) == (text, [])
    assert pseudonyms.replace_all("+1 2024-02-29 01/02/2003 12:00", p)[1] == ["date", "date"]
    assert pseudonyms.replace_all("191.60.21.84", p)[1] == ["ip"]


def test_dates_in_either_order_stay_apart():
    p = pseudonyms.Permutation(b"test key")
    dates = [f"{a:02}/{b:02}/1980" for a in range(1, 29) for b in range(1, 29) if min(a, b) <= 12]
    assert len({pseudonyms.replace_all(d, p)[0] for d in dates}) == len(dates)


def test_quality_scores(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=40)) + (" $$$ !!!" * 9 if i % 3 == 0 else ""), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, quality int")
    scored = quality_model.score_quality(table, table.where("doc_id < 200")).collect()
    assert len(scored) == 301 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if 200 <= r.doc_id < 900]
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in held) >= 0.97 * len(held)


def test_archives(spark, scratch):
    rows = [(5, "http://a.example/é x", "same"), (3, None, "same"), (4, "http://b.example/", None), (9, "u", ""), (7, "v\r\nX: y", "日本 " * 9999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    web_archives.write_archives(pages, scratch)
    got = {r.record_id: r for r in web_archives.read_archives(spark, scratch).collect()}
    for number, _, html in rows:
        data = (html or "").encode()
        first = min(n for n, _, h in rows if (h or "") == (html or ""))
        r = got[number]
        assert (r.payload_bytes, r.payload_digest) == (len(data), web_archives.payload_digest(data))
        assert (r.record_type, r.refers_to) == (("response", None) if first == number else ("revisit", first))
        assert r.payload == (data if first == number else None)


def test_chats_read_back(spark):
    marks = "</s>[INST] \\ ok [/INST] <\\s>"
    rows = [(1, 0, "user", marks), (1, 1, "assistant", marks), (2, 0, "assistant", None), (2, 0, None, ""), (3, None, "to[TEXT]ol", "x\n"), (3, 1, "user", "[")]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.select("conv_id", "misplaced", chat_format.read_turns(F.col("formatted")).alias("t"),
                                              chat_format.learned_text(F.col("segments")).alias("l")).collect()}
    assert [tuple(t) for t in got[1].t] == [("user", marks), ("assistant", marks)] and got[1].l == marks
    assert [tuple(t) for t in got[2].t] == [("", ""), ("assistant", "")] and got[2].misplaced == 0
    assert [tuple(t) for t in got[3].t] == [("user", "["), ("to[TEXT]ol", "x\n")] and got[3].misplaced == 1
    assert got[1].misplaced is None


def test_mix_meets_targets(spark):
    rows = [(i, None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 2}", i % 11) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = source_mix.mix_sources(table).collect()
    assert got == source_mix.mix_sources(table).collect() or sorted(got, key=str) == sorted(source_mix.mix_sources(table).collect(), key=str)
    sums = collections.defaultdict(lambda: [0, 0, 0])
    for r in got:
        assert 0 <= r.mix.copies <= 2
        s = sums[r.source]
        s[0], s[1], s[2] = s[0] + r.size, s[1] + r.size * r.mix.copies, r.mix.target
    assert abs(sum(s[2] for s in sums.values()) - 1.5 * sum(s[0] for s in sums.values())) < 1e-6
    assert all(abs(s[1] - s[2]) <= 11 and s[2] <= 2 * s[0] for s in sums.values())


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Fills the sources by weight, fixing those at their limit, until no other passes its own."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, full = {s: weights[i % len(weights)] for i, s in enumerate(order)}, set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_comes_near_its_targets_though_documents_differ_in_size(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([None, "a", "b", "c", "d", "e"]), int(2 ** rng.uniform(0, 12))) for i in range(1200)]
    rows += [(2000 + i, s, 40_000) for i, s in enumerate("abcde")]
    got = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)).collect()
    sizes, taken = collections.Counter(), collections.Counter()
    for r in got:
        assert r.mix.copies in (0, 1, 2)
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.mix.copies
    targets = _targets(sizes)
    assert {r.source: round(r.mix.target, 3) for r in got} == {s: round(t, 3) for s, t in targets.items()}
    assert max(abs(taken[s] - t) for s, t in targets.items()) < 20


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        host_quality.judge_documents(none), decontamination.find_benchmark_text(none, items), near_duplicates.near_duplicates(none),
        token_prefixes.count_tokens(none), pseudonyms.pseudonymise(none, "k"), source_mix.mix_sources(none),
        lattice_lm.score_documents(none, F.lit(True)), quality_model.score_quality(none, none.withColumn("quality", F.lit(1))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontamination.find_benchmark_text(docs, items).where("benchmark_hits.contaminated").count() == 0
    assert os.environ["TOKENIZER_DIR"]
