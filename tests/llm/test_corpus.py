"""Corpus operators against plain versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from abatekit.llm import (
    chat_format, decontamination, exact_dedup, line_dedup, packing, passages, personal_data, simhash, toxicity, warc,
)
from abatekit.llm.components import connected_components

DOCS = "doc_id long, text string, digest string, n_chars long, `start` int"


def words(n: int, seed: int) -> str:
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, blanks, a repeated row and a very long text; columns with clashing names."""
    base = words(300, 1)
    edited = base.split()
    edited[40] = "changed"
    texts = [base, base, " ".join(edited), None, "", "  \n ", words(60, 2), words(60, 2) + "\n" + words(90, 3),
             words(90, 3) + " tail", words(30_000, 4), "é " * 500, "one two"]
    rows = [(i, t, "x", len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], DOCS)


def test_exact_groups(spark, docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    want = sorted((i, max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in rows)
    for digest in (exact_dedup.sha256_hex, lambda t: F.length(t).cast("string")):  # the second one collides
        got = exact_dedup.exact_groups(docs, digest).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == want
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    want = Counter((r.doc_id, plain_fingerprint(r.text)) for r in docs.collect())
    assert Counter((r.doc_id, r.bits % 2**64) for r in simhash.fingerprints(docs).collect()) == want


def test_near_links_are_complete(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for b in list(bits):
        for n in (1, 2, 3):
            bits.add(b ^ sum(1 << i for i in rng.sample(range(64), n)))
    signed = [b - 2**64 if b >> 63 else b for b in bits]
    got = simhash.near_links(spark.createDataFrame([(b,) for b in signed], "bits long")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_visits_are_not_sent_through_the_driver(spark):
    prints = spark.createDataFrame([(1,), (3,)], "bits long")
    plan = simhash.near_links(prints)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_odd_texts(docs):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got[1] == 0 and got[3] == got[4] == got[5] == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.without_near_duplicates(docs).columns == docs.columns


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_repeated_lines(spark, docs):
    lines = [words(30, 10), words(30, 11), words(3, 12), words(40, 13)]
    near = lines[3].split()
    near[-1] = "other"
    extra = [(20, "\n".join(lines), "", 0, 0), (21, "\n".join([lines[1], lines[2], " ".join(near)]), "", 0, 0),
             (22, lines[1], "", 0, 0), (None, lines[1], None, None, None)]
    table = docs.unionByName(spark.createDataFrame(extra, DOCS))
    occurrences = sorted({(r.doc_id, i, line) for r in table.collect() if r.text is not None and r.doc_id is not None
                          for i, line in enumerate(r.text.split("\n")) if line.split()})
    sets = [(d, i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}) for d, i, line in occurrences for w in [line.split()]]
    want = {(d, i) for n, (d, i, s) in enumerate(sets) if any(len(s & o) >= 0.8 * len(s | o) for _, _, o in sets[:n])}
    got = line_dedup.repeated_lines(table).collect()
    assert {(r.doc_id, r.line) for r in got} == want and {(21, 0), (21, 1), (21, 2), (22, 0)} <= want
    kept = {r.doc_id: r for r in line_dedup.without_repeated_lines(table).collect()}
    assert kept[21].text == "" and kept[21].n_chars == 0 and kept[None].text == lines[1]
    assert kept[20].text == "\n".join(lines) and kept[3].text is None


def test_a_line_is_linked_to_all_similar_lines(spark):
    base = words(40, 15).split()
    near = [" ".join([*base[:-1], f"end{i}"]) for i in range(4)]
    docs = spark.createDataFrame([*enumerate(near), (4, near[2])], "doc_id long, text string")
    found = {(r.doc_id, r.keep_doc_id) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(i, k) for i in range(4) for k in range(i)} | {(4, 2)}


def test_wanted_lines_do_not_swell_the_plan(spark):
    wanted, others = spark.range(5000).selectExpr("xxhash64(id) AS key"), spark.range(100_000).selectExpr("xxhash64(id) AS key")
    found = others.where(line_dedup._may_hold(wanted, F.col("key")))
    assert found.join(wanted, "key").count() == 5000 and found.count() < 10_000
    assert len(found._jdf.queryExecution().toString()) < 100_000


def test_repeated_lines_of_few_words_or_other_spacing(spark):
    long = words(12, 14)
    texts = ["Home\nHome page\n" + long, "Home\n\n \nhome\n Home\tpage\r", long.replace(" ", "\t"), long.replace(" ", "\u00a0 "), "page Home"]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, 0, 0, 0, 1.0), (1, 4, 0, 1, 1.0), (2, 0, 0, 2, 1.0), (3, 0, 0, 2, 1.0)}


def test_repeated_passages(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[p:p + 400] for _, t in rows for p in range(len(t) - 399))
    want = []
    for i, t in rows:
        gone = set()
        for p in range(len(t) - 399):
            if seen[t[p:p + 400]] > 1:
                gone.update(range(p, p + 400))
        want.append((i, len(t), bytes(b for p, b in enumerate(t) if p not in gone)))
    got = passages.without_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == sorted(want)


def test_packing_is_a_partition(docs):
    bins = packing.pack(docs, pieces_per_group=5).collect()
    taken = Counter((d, s, e) for b in bins for d, s, e in zip(b.doc_ids, b.starts, b.ends))
    slots = Counter()
    for (d, s, e), n in taken.items():
        slots[d] += n * (e - s)
    want = Counter()
    for r in docs.collect():
        want[r.doc_id] += len((r.text or "").encode()) + 1
    assert slots == want
    assert all(b.used <= b.capacity and b.capacity in packing.CAPACITIES for b in bins)
    assert all(b.used > c for b in bins for c in packing.CAPACITIES if c < b.capacity)


def least_cost(lengths, capacities):
    """Cost of the best packing, by trying every set of pieces for the bin of the first one."""
    size = [sum(n for i, n in enumerate(lengths) if chosen >> i & 1) for chosen in range(1 << len(lengths))]
    cost = [0.0] * len(size)
    for left in range(1, len(size)):
        first = left & -left
        others = more = left ^ first
        cost[left] = float("inf")
        while True:
            used = size[more | first]
            if used <= capacities[-1]:
                bin_cost = packing.sequence_cost(next(c for c in capacities if c >= used))
                cost[left] = min(cost[left], bin_cost + cost[others ^ more])
            if not more:
                break
            more = (more - 1) & others
    return cost[-1]


def test_packing_is_close_to_the_best_packing():
    rng = random.Random(1)
    ratios = []
    for _ in range(60):
        lengths = [rng.choice([rng.randint(1, 8192), rng.randint(1, 3000), rng.randint(500, 2048)]) for _ in range(rng.randint(1, 8))]
        bins, cost = packing.best_fit(lengths, packing.CAPACITIES)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        ratios.append(cost / least_cost(lengths, packing.CAPACITIES))
    assert min(ratios) > 1 - 1e-9 and max(ratios) < 1.25 and sum(ratios) / len(ratios) < 1.02


def test_bins_open_at_the_cheapest_size():
    sizes = (2048, 4096, 8192)
    assert [len(b) for b in packing.best_fit([1500, 1500, 1000], sizes)[0]] == [3]  # 4096 holds all, 2048 only one or two
    assert packing.cheapest_capacity(2000, sizes, Counter(), 0) == 2048
    assert packing.best_fit([], sizes) == ([], 0)


def test_archives_round_trip(spark, tmp_path):
    same = "<p>" + words(400, 20) + "</p>"
    pages = [(1, "http://a/\n", same), (2, None, same), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (9, "u", same)]
    made = warc.write_archives(warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    for row in made:
        (tmp_path / row.path).write_bytes(bytes(row.content))
    got = {r.page_id: r for r in warc.read_archives(spark.read.format("binaryFile").load(str(tmp_path))).collect()}
    for page_id, _, html in pages:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest, r.error) == (len(data), hashlib.sha1(data).hexdigest(), None)
        assert (r.record_type, r.refers_to) == (("revisit", 9) if page_id in (1, 2) else ("response", None))
        assert r.payload is None if page_id in (1, 2) else bytes(r.payload) == data
    cut = spark.createDataFrame([("cut", bytes(made[0].content)[:-9])], "path string, content binary")  # damaged on purpose
    assert any(r.error for r in warc.read_archives(cut).collect())


def test_conversations_round_trip(spark):
    marks = "\\### Assistant: </turn> ok\\"  # made up: the template's own marks
    turns = [(1, 0, "system", "be brief"), *((1, i, ("assistant", "user")[i % 2], f"{marks} {i} " + "é" * 400) for i in range(1, 12)),
             (2, None, None, None), (2, 0, "assistant", "####\\\\#"), (2, 0, "assistant", "####\\\\#")]
    made = chat_format.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=900)
    assert max(len(r.windows) for r in made.collect()) > 1
    for r in chat_format.read_windows(made).collect():
        want = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert list(r.targets) == [text for role, text in want if role == "assistant"]


def test_personal_data(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    texts = ["a@b.com_x@c.de y@z.com.. 1.2.3.4.5.6.7.8 01.002.0003.4 1.2.3.256", None, "", "9" * 30_000 + " é x@y.zz",
             "card 4111 1111 1111 1111, 4111 1111 1111 1112 or +1 (212) 555-0100"]  # made-up numbers
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.base] for r in personal_data.find_personal_data(table).collect()}
    for i, text in enumerate(texts[:4]):
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text or "")
                if k == "email" or all(int(x) < 256 for x in m[0].split("."))]
        assert sorted(got[i]) == sorted(want)
    assert got[4] == [("card", 5, 24), ("phone", 49, 66)]


def test_all_digits_of_a_wide_phone_match_count(spark):
    texts = ["+1 (212) 555-0100" + " " * 60 + "2024-01-01", "+1" + "." * 70 + " 212 555 0100"]  # made-up numbers
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.base] for r in personal_data.find_personal_data(table).collect()}
    assert got == {0: [], 1: [("phone", 0, len(texts[1]))]}


def test_national_phone_numbers(spark):
    rng = random.Random(8)  # all numbers are made up
    def digits(*sizes):
        return [str(rng.randrange(10 ** (n - 1), 10 ** n)) for n in sizes]
    texts = []
    for _ in range(30):
        texts += ["Tél. : 0" + " ".join(digits(1, 2, 2, 2, 2)), "Telefon: 0" + "/".join(digits(2, 8)), "Teléfono " + " ".join(digits(3, 3, 3)),
                  "call +1 212 555 " + digits(4)[0], "on 2024-01-15 it was 12 000 000", f"page {digits(2)[0]} of {digits(3)[0]}",
                  "number " + digits(16)[0]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans if not s.base] for r in personal_data.find_personal_data(table).collect()}
    for i, text in enumerate(texts):
        assert got[i] == ([("phone", re.search("[0-9].*", text)[0])] if i % 7 < 3 else []), text


def test_votes_learn_from_agreement():
    cell = dict(kind="phone", shape="10 true")
    cells = [cell | dict(regex=1, gazetteer=1, context=1, n=500), cell | dict(regex=-1, gazetteer=0, context=-1, n=800),
             cell | dict(regex=0, gazetteer=1, context=1, n=20), cell | dict(regex=0, gazetteer=-1, context=-1, n=20)]
    found = personal_data.fit_votes(cells)
    assert found["phone", 0, 1, 1, "10 true"] > 0.9 > 0.1 > found["phone", 0, -1, -1, "10 true"]


def test_stems_with_one_edit():
    automaton = toxicity.StemAutomaton(["grumpf", "zonk", "zonk" + toxicity.END, "bif" + toxicity.END])  # made-up insults
    assert automaton.match("grumpfig") == (0, 0) and automaton.match("zonks") == (1, 0) and automaton.match("bif") == (3, 0)
    for misspelled in ("grunpf", "grumf", "grummpf", "gruumpfs", "rumpf", "krumpf", "ggrumpf", "grump"):
        assert automaton.match(misspelled) == (0, 1)
    for misspelled in ("zohk", "onk", "bonk", "zonnk"):
        assert automaton.match(misspelled) == (2, 1)
    for other in ("gruxyf", "umpf", "zohks", "bifs", "baf", "if", "", "b"):
        assert automaton.match(other) is None


def test_short_terms_enter_the_lexicon_whole(spark):
    texts = [("you bif!", 1), ("a bif, zonk", 1), ("bif", 1), ("zonk zonker", 1), ("zonk", 1), ("bifocal a you", 0), (None, 0), ("", 0)]  # made up
    stems = toxicity.learn_stems(spark.createDataFrame(texts, "text string, toxic int"), support=0.5)
    assert stems == ["bif" + toxicity.END, "zonk", "zonk" + toxicity.END]


def test_toxicity_on_held_out_rows(spark, data_dir):
    tables = {t: spark.read.parquet(str(data_dir / "sf0.1" / f"{t}.parquet")) for t in ("documents", "labels")}
    model = toxicity.train(tables["documents"], tables["labels"])
    held = (toxicity.score(tables["documents"], model).join(tables["labels"], "doc_id").where(toxicity.fold() == 0)
            .select(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("double"))).first()[0])
    assert held > 0.97
    kept = toxicity.without_toxic(tables["documents"], model)
    assert kept.columns == tables["documents"].columns and 0 < kept.count() < tables["documents"].count()
    assert toxicity.train(tables["documents"], tables["labels"].limit(0)).stems == ()


def test_leaks(spark):
    items = [(i, words(25, 100 + i) + ". " + words(6, 200 + i)) for i in range(8)] + [(50, None), (51, "too short")]
    filler = [(i, words(400, 300 + i)) for i in range(150)]
    planted = []
    for i, text in items[:8]:
        changed = text.split()
        del changed[7], changed[15]
        planted += [(1000 + i, f"{words(70, 400 + i)} {text} {words(50, 500 + i)}"),
                    (2000 + i, f"{words(33, 600 + i)} {' '.join(changed).upper()} {words(80, 700 + i)}")]
    docs = spark.createDataFrame([*filler, *planted, (5000, None), (5001, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()}
    want = {(base + i, i) for i in range(8) for base in (1000, 2000)}
    assert found <= want and len(found) >= 0.9 * len(want)
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_short_items_in_long_texts(spark):
    sizes = [1, 2, 3, 5, 7, 8, 9, 10, 12, 15]
    items = [(n, words(n, 800 + n).upper()) for n in sizes]
    common = words(3000, 900).split()
    texts = [(i, " ".join(random.Random(i).choices(common, k=600))) for i in range(60)]
    held = [(100 + n, f"{texts[n][1]} {item} {texts[n + 1][1]}") for n, item in items]
    docs = spark.createDataFrame([*texts, *held], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {(100 + n, n) for n in sizes} <= found
    padded = {(d, n) for d, text in [*texts, *held] for n, item in items if n < 5 and f" {item.lower()} " in f" {text.lower()} "}
    assert {(d, n) for d, n in found if n < 5} == padded


def test_latent_space_knows_the_words_of_all_documents(spark):
    rare = [words(1, 1000 + i) + str(i) for i in range(200)]
    texts = [*enumerate(rare), *((i, "the same few words") for i in range(200, 4400))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = decontamination.latent_space(docs, decontamination.inverse_frequencies(docs))
    numbers = decontamination.numbered(" ".join(rare), decontamination.WordNumbers())
    assert abs(table[numbers & decontamination.FEATURES - 1]).max(axis=1).min() > 0
