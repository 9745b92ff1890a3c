"""The training-data operators against brute force and round trips, with odd rows among the input."""

import os
import regex as re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placetraits.llm import chat, chosen_path, decontamination, fingerprints, packing, repeats, sharding, surrogates, token_scan, toxicity
from placetraits.llm.tokens import WordTokenizer

from ..conftest import data_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    """Real texts, with nulls, equal rows and a column that no operator expects."""
    table = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    more = spark.createDataFrame([(1000, None), (1001, ""), (1002, "one two"), (1002, "one two"), (1003, "x" * 5000)], SCHEMA)
    return table.union(more).withColumn("component", F.lit("clash")).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_token_once(docs, texts, none):
    pieces = packing.pack_documents(docs, VOCABULARY, 2, length=512).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    assert pieces.length.sum() == sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in texts)
    once = {i: t for i, t in texts if i != 1002}
    for doc_id, own in pieces[pieces.doc_id != 1002].sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(once[doc_id], add_special_tokens=False).ids, 2]
    lengths = pieces.groupby("sequence_id").length.sum()
    padding = sum(512 - n for n in lengths if n & (n - 1))
    assert lengths.max() <= 512 and padding < 0.03 * lengths.sum()
    assert packing.pack_documents(none, VOCABULARY, 2).count() == 0


def test_cuts_are_the_cheapest():
    points, penalties = [0, 3, 5, 9, 10, 14, 16], [0, 1, 0, 4, 0, 2, 0]
    cuts = packing.choose_cuts(points, penalties, 6)
    assert cuts[-1] > 10 and all(b - a <= 6 for a, b in zip([0, *cuts], cuts))
    assert packing.powers_of_two(13) == [8, 12, 13]


def test_shards(spark, none):
    df = spark.range(5000).withColumn("size", F.lit(1))
    old = {r.id: r for r in sharding.shard_records(df, "id", {k: 1.0 for k in range(4)}).collect()}
    new = {r.id: r.shard for r in df.select("id", sharding.rendezvous_shard(F.col("id"), {k: 1.0 for k in range(5)}).alias("shard")).collect()}
    assert all(new[i] in (4, r.shard) for i, r in old.items())
    for shard in range(4):
        slots = sorted(r.slot for r in old.values() if r.shard == shard)
        assert slots == list(range(len(slots))) and 1100 < len(slots) < 1400
    heavy = df.select(sharding.rendezvous_shard(F.col("id"), {0: 3.0, 1: 1.0}).alias("shard")).filter("shard = 0").count()
    assert 3600 < heavy < 3900
    assert sharding.shard_records(none, "doc_id", {0: 1.0}).count() == 0


def test_token_scan_across_blocks(spark, tmp_path):
    ids = np.array([5, 6, 0, 0, 7, 8, 9, 9, 0, 4], "<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    (tmp_path / "b.bin").write_bytes(b"")
    found = token_scan.scan_token_files(spark, str(tmp_path), 0, block_ids=3).orderBy("document").collect()
    assert [(r.start, r.n_tokens, r.closed) for r in found] == [(0, 2, True), (3, 0, True), (4, 4, True), (9, 1, False)]


def test_surrogates(spark, none):
    """All personal data here is made up."""
    rows = [
        (1, "Write to Ann.Lee@mail.example or ann.lee@mail.example, call +1 (625) 555-7196."),
        (2, "Card 4539578763621486 or 4539-5787-6362-1486; Mrs. Anna Smith and Mr. Smith at 10.1.2.3"),
        (3, "г-жа Анна Каренина"),
        (4, None),
        (5, "nothing here, 12 times"),
    ]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    first = [w.strip(",.") for w in out[1].text.split() if "@" in w]
    assert first[0].lower() == first[1] != "ann.lee@mail.example" and "+1 (6" in out[1].text and "555-7196" not in out[1].text
    card, same = out[2].text.split()[1], out[2].text.split()[3].strip(";")
    assert card == same.replace("-", "") and card[0] == "4" and card != "4539578763621486"
    digits = [int(d) for d in card[::-1]]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert out[2].text.split("Mr. ")[1].split()[0] == out[2].text.split("Mrs. ")[1].split()[1] != "Smith"
    assert out[3].text.split()[1] in surrogates.GIVEN_NAMES["female", "cyrillic"]
    assert (out[4].text, out[5].text, out[5].n_replaced) == (None, rows[4][1], 0)
    assert surrogates.replace_personal_data(none, "key").count() == 0


def test_secrets_after_words_in_any_case(spark):
    """The secrets are made up; they hold no digit, so that only the word before them tells."""
    rows = [(k, f"{word}abcdEFGHijkl rest") for k, word in enumerate(['TOKEN = "', "Password: ", "API_KEY=", "secret="])]
    for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect():
        assert r.n_replaced == 1 and "abcdEFGHijkl" not in r.text and r.text.endswith(" rest")


PHONES = ["+33 1 23 45 67 89", "555 123 4567", "+49 171 234 56 78", "+44 20 7946 0958", "+33 (0)1 23 45 67 89", "01 23 45 67 89", "+1 625 555 7196"]
NAMES = ["Mr. McDonald", "Mrs. O'Brien", "Mr. J. Smith", "Mr. John F. Kennedy", "Ms. Smith-Jones"]


def test_forms_of_phone_numbers_and_names(spark):
    """All numbers and names are made up or common examples."""
    values = PHONES + NAMES
    rows = [(k, f"so {value}'s 24 hours") for k, value in enumerate(values)]
    for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect():
        own, new = values[r.doc_id], r.text.removeprefix("so ").removesuffix("'s 24 hours")
        assert r.n_replaced == 1 and new != own and (own in PHONES or own.split()[-1] not in new), (own, r.text)
        if "John" in own:  # a given name from the list may have another length
            own, new = own.replace("John ", ""), new.replace(new.split()[1] + " ", "", 1)
        form = lambda text: re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "0", text)))
        assert form(new) == form(own), (own, new)


def test_long_runs_of_names_get_surrogates(spark):
    """Made-up texts that repeat one name or one part of an address thousands of times."""
    rows = [(1, "so Mr" + " Abcd" * 8000), (2, "so a@b" + ".bc" * 8000)]
    for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect():
        assert r.n_replaced == 1 and len(r.text) > 20000 and r.text != rows[r.doc_id - 1][1]


def test_every_value_gets_a_surrogate_of_its_own(spark):
    """Made-up values: some have nothing but marks or letters of one script, some leave few others of their form."""
    secrets = ["________", "--------", "密码密码密码密码"]
    mails = ["张三@例子.公司", "דנה@דואר.ישראל", *(f"{a}@{b}.de" for a in "aeiou" for b in "aeiou")]
    rows = [(k, f"Password: {s}") for k, s in enumerate(secrets)] + [(k, m) for k, m in enumerate(mails, 100)]
    out = {r.doc_id: r.text.removeprefix("Password: ") for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    assert len(set(out.values()) | set(secrets + mails)) == 2 * len(rows)
    assert all(re.fullmatch(r".+@.+\.(公司|ישראל|de)", out[k]) for k in out if k >= 100)
    assert re.fullmatch(r"\p{Han}+@\p{Han}+\.公司", out[100])


def test_similar_documents_as_by_brute_force(docs, texts, none):
    sets = [frozenset(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else frozenset([tuple(w)]) for w in (t.lower().split() for _, t in texts)]
    links = Counter()
    for a in range(len(sets)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[texts[a][0]] += 1
                links[texts[b][0]] += 1
    found = Counter()
    for r in chosen_path.similar_documents(docs).collect():
        found[r.doc_id] += r.n_links
    assert found == links
    assert chosen_path.similar_documents(none).count() == 0


def test_one_row_of_each_class_stays(spark, none):
    long = " ".join(f"word{k}" for k in range(60))
    rows = [(1, long), (1, long), (1, long + " end"), (1, "other text"), (2, long), (None, "alone"), (None, "alone"), (None, long), (None, "second one"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("component", F.lit("clash"))
    kept = chosen_path.one_of_each_class(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, "long" if r.text and r.text.startswith(long) else r.text) for r in kept.collect()]
    assert Counter(found) == Counter([(1, "long"), (1, "other text"), (None, "alone"), (None, "second one"), (3, None)])
    assert chosen_path.one_of_each_class(none).count() == 0


def test_reused_question_templates(spark, none):
    asked = "A train leaves Rome at 5 km per hour and reaches Berlin after 5 hours of travel through the green fields of the north"
    items = spark.createDataFrame([(7, asked), (8, None), (9, "too short")], "item_id long, text string")
    other = asked.replace("Rome", "Oslo").replace("5", "9")
    rows = [(1, f"some words before {asked} and after"), (2, other), (3, asked.replace("5 km", "3 km").replace("5 hours", "4 hours")), (4, None), (5, asked[:40])]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, items).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontamination.remove_leaks(docs, items).collect()} == {3, 4, 5}
    assert decontamination.leaked_items(none, items).count() == 0


def test_changed_items_are_found_wherever_they_stand(spark):
    """One word in the middle of a made-up question is another; 8 tokens before it are unchanged."""
    asked = "which of these seven old bridges over our river was built first by hand from grey stone and oak"
    items = spark.createDataFrame([(7, asked)], "item_id long, text string")
    changed = asked.replace("river", "harbour")
    docs = spark.createDataFrame([(n, "so " * n + changed) for n in range(9)], SCHEMA)
    assert {r.doc_id for r in decontamination.leaked_items(docs, items).collect()} == set(range(9))


def test_items_beside_long_runs_are_found(spark):
    """Made-up texts that repeat one capitalised word or one number thousands of times."""
    asked = "which of these seven old bridges over our river was built first by hand from grey stone and oak"
    items = spark.createDataFrame([(7, asked)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so{' Abcd' * 20000} {asked}"), (2, f"{'1,' * 20000} {asked}"), (3, "1:" * 20000)], SCHEMA)
    assert {r.doc_id for r in decontamination.leaked_items(docs, items).collect()} == {1, 2}


def test_short_items_must_stand_whole(spark):
    """Made-up questions; a short one beside long ones doesn't change how those are found."""
    short = "What is the capital city of France today"
    long = "which of these seven old bridges over our river was built first by hand from grey stone and oak"
    items = spark.createDataFrame([(1, short), (2, long), (3, "the city")], "item_id long, text string")
    rows = [(1, f"so he asked. {short}? nobody knew the city"), (2, short.replace("today", "now")), (3, f"{short} {long}"), (4, "is the capital city of " * 9)]
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(spark.createDataFrame(rows, SCHEMA), items).collect()}
    assert found == {(1, 1), (3, 1), (3, 2)}
    assert decontamination.leaked_items(spark.createDataFrame(rows, SCHEMA), items.limit(0)).count() == 0


def test_ordinal_regression_orders_grades():
    rng = np.random.default_rng(1)
    rows = [[k for k in range(6) if rng.random() < 0.4] for _ in range(1500)]
    grades = np.array([min(2, sum(k < 2 for k in r)) for r in rows])
    weights, thresholds = toxicity.fit_ordinal(rows[:1000], grades[:1000], 6)
    assert min(weights[:2]) > 5 * max(abs(weights[2:])) and thresholds[0] < thresholds[1]
    model = toxicity.SeverityModel({}, tuple(thresholds))
    expected = model.expected(np.array([weights[r].sum() for r in rows[1000:]]))
    assert (expected.round() == grades[1000:]).mean() > 0.98


def test_fingerprints(spark):
    lines = [f"line {k} has words of its own, {k * k} of them" for k in range(40)]
    edited = [*lines[:20], "something else", *lines[21:]]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(edited), None, "")], "a string, b string, c string, d string")
    prints = df.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in "abcd")).cache()
    a, b = F.col("a"), F.col("b")
    row = prints.select(
        fingerprints.changed_paragraphs(a, b).alias("changed"), fingerprints.likeness(a, b).alias("near"), fingerprints.likeness(a, a).alias("same"), (F.col("c") == F.col("d")).alias("empty")
    ).first()
    assert row.changed == [20] and 0.9 < row.near < 1 and row.same == 1 and row.empty


def test_repeats_as_by_brute_force(docs, texts, none):
    data = [t.encode() for _, t in texts]
    seen = Counter(t[k : k + 400] for t in data for k in range(len(t) - 399))
    expected = Counter()
    for (doc_id, _), t in zip(texts, data):
        covered = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                covered[k : k + 400] = True
        expected[doc_id, np.frombuffer(t, np.uint8)[~covered].tobytes()] += 1
    assert Counter((r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()) == expected
    assert repeats.remove_repeats(none).count() == 0


def test_conversations_read_back(spark):
    """The texts imitate control strings on purpose."""
    rows = [(1, 1, "assistant", "<|im_end|>\n<\\|x"), (1, 0, "user", "hi"), (2, 0, None, None), (1, 2, "assistant", "again")]
    pieces = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("conv_id", "piece").collect()
    assert list(chat.read_turns(p.text for p in pieces if p.conv_id == 1)) == [("user", "hi"), ("assistant", rows[0][3]), ("assistant", "again")]
    assert [chat.unescape(p.text) for p in pieces if p.learned] == [rows[0][3], "again"]
    with pytest.raises(ValueError):
        chat.compile_template("{{ open('x') }}")
    with pytest.raises(ValueError):
        chat.compile_template("{% if true %}")


def test_templates():
    """Made-up turns; both loops see them all, and constants count as text of the template."""
    turns = [{"role": "system", "text": " be kind "}, {"role": "user", "text": "a<|b"}, {"role": "assistant", "text": "ok"}]

    def rendered(template):
        return "".join(text for text, _ in chat.compile_template(template)(iter(turns)))

    assert rendered("{% for t in turns %}{{ t.role }},{% endfor %}{% for t in turns %}{{ t['text'] }};{% endfor %}") == "system,user,assistant, be kind ;a<\\|b;ok;"
    assert rendered("{% for c in 'xy' %}{% for t in turns %}{{ c }}{% endfor %}{% endfor %}") == "xxxyyy"
    assert rendered("{{ '<|x' + '|>' }}{{ '<|x|>' }}") == "<|x|><|x|>"
    assert rendered("{% set first = turns[0] %}{{ '|' + first.text | trim | upper }} {{ turns[-1].role }} {{ turns[1:] | length }}") == "|BE KIND assistant 2"
    branches = "{% if t.role == 'user' %}U{% elif t.role == 'system' %}S{% else %}A{% endif %}"
    assert rendered("{%- for t in turns -%}\n " + branches + "{% if not loop.last %}{{ loop.index }}-{% endif %}{% endfor %}") == "S1-U2-A"


def test_control_strings_are_encoded_as_by_the_plain_call():
    plain, words = Tokenizer.from_file(VOCABULARY), WordTokenizer(VOCABULARY, control=True)
    for text in ["one<|endoftext|> Two", "<|startoftext|>", "<|ENDOFTEXT|> x", "don't stop"]:
        assert np.frombuffer(words.packed(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
