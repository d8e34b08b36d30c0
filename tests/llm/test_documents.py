"""Document operators against brute force on small texts made up for the tests, odd rows included."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelcast.llm.benchmark_windows import benchmark_matches, without_benchmark_text
from panelcast.llm.language_profiles import identify_languages, with_known_language
from panelcast.llm.licenses import scan_licenses
from panelcast.llm.line_rules import clean_lines
from panelcast.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from panelcast.llm.personal_data import personal_data_report, redact
from panelcast.llm.sequence_packing import SequenceLimits, pack_documents, place
from panelcast.llm.token_lengths import token_length_report
from panelcast.llm.weak_quality import sample_texts, score_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "ONE two"), (6, "one two three four five six"),
        (20, " ".join(base)), (21, " ".join(base).upper()), (22, " ".join(near)), (23, " ".join(near)), (23, " ".join(near)),
        (None, " ".join(base)), (30, " ".join(prose(2, 60) * 40)), (31, "x" * 30_000), (32, " ".join([*base, *prose(3, 200)])),
        (40, "Write to bob@example.com or +1 504 555 2652 from 10.0.0.1, card 4111 1111 1111 1111."),
        (41, "Released under the MIT License."), (42, "one <|endoftext|> two<|endoftext|>"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in texts], SCHEMA)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_duplicate_groups_equal_brute_force(texts, docs):
    sets = [shingles(t) for _, t in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    first = {x: min((texts[i][0] for i in range(len(sets)) if label[i] == x and texts[i][0] is not None), default=None) for x in label}
    want = Counter((texts[i][0], len(sets[i]), first[label[i]]) for i in range(len(sets)))
    got = near_duplicate_groups(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    kept = without_near_duplicates(docs).collect()
    assert len(kept) == len({x for i, x in enumerate(label) if sets[i]}) + sum(not s for s in sets)
    assert {r["doc_id"] for r in kept} >= {1, 2, 3, 4, 20} and not {r["doc_id"] for r in kept} & {5, 21, 22, 23, None}


def test_large_group_of_near_copies_is_one_component(spark):
    base, random = prose(5, 150), np.random.default_rng(6)
    rows = [(i, " ".join([*base[: (k := int(random.integers(150)))], f"w{i}", *base[k + 1 :]])) for i in range(300)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0}


def test_every_token_lies_in_one_piece(texts, docs, tmp_path):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs).toPandas()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts if i is not None}
    for row in rows[rows["doc_id"].notna() & (rows["doc_id"] != 23)].itertuples():
        piece = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert (row.doc_tokens, row.ids_crc32) == (len(ids[row.doc_id]), zlib.crc32(piece.tobytes()))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 1024


def test_packing_keeps_all_limits():
    sizes = np.random.default_rng(1).integers(1, 60, (500, 1)) * [1, 0] + [0, 1]
    sequence, _ = place(sizes, SequenceLimits(100, 4, 3))
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, sizes[:, 0]).max() <= 100


def test_length_report_answers_every_limit(docs):
    rows = pack_documents(docs).dropDuplicates(["doc_id", "doc_tokens"]).toPandas()
    report = token_length_report(docs).collect()
    assert sum(r["documents"] for r in report) == docs.count()
    assert {r["tokens"] + 1 for r in report} == set(rows["doc_tokens"])
    for r in report:
        assert r["truncated_tokens"] == sum(min(x["tokens"], r["tokens"]) * x["documents"] for x in report)


def test_languages_are_told_apart(spark, docs):
    said = {"en": "the weather is nice and the sun shines on this house", "de": "das wetter ist schön und die sonne scheint auf dieses haus"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(t.split())), k) for k, t in said.items() for i in range(40)]
    data = spark.createDataFrame([*rows, (90, "12 !", "en"), (91, None, "en")], "doc_id long, text string, lang string")
    got = identify_languages(data).collect()
    assert len(got) == 82 and {r["lang_pred"] for r in got if r["doc_id"] >= 90} == {"und"}
    assert Counter(r["lang_pred"] for r in got) == {"en": 40, "de": 40, "und": 2}
    assert {r["lang_pred"] for r in identify_languages(docs).collect()} == {"und"}


def test_only_texts_of_no_known_language_are_dropped(spark):
    said = {"en": "the weather is nice and the sun shines on this house", "de": "das wetter ist schön und die sonne scheint auf dieses haus"}
    rows = [(i, t, k) for k, t in said.items() for i in range(20)]
    rows += [(90, "the sun is nice", None), (91, "Сегодня хорошая погода", None), (92, "12 !", None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = with_known_language(data).collect()
    assert len(kept) == 41 and [r["lang"] for r in kept if r["doc_id"] >= 90] == ["en"]
    unlabelled = with_known_language(data.selectExpr("doc_id", "text", "cast(null as string) as lang")).collect()
    assert len(unlabelled) == 42 and {r["lang"] for r in unlabelled} == {None}


def test_benchmark_items_are_found_whole_or_nearly(spark, docs):
    item = prose(1, 200)[50:90]
    changed = [*item[:2], "other", *item[3:]]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(changed)), (3, "a b"), (4, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_matches(docs, benchmark).collect()}
    assert {d for d, _ in found} == {None, 20, 21, 22, 23, 32} and {i for _, i in found} == {1, 2}
    assert found[20, 1]["similarity"] == 1 and found[20, 1]["first_word"] == 50 and 0.8 <= found[20, 2]["similarity"] < 1
    assert without_benchmark_text(docs, benchmark).count() == docs.count() - 7


def test_personal_data_is_found_and_replaced(docs):
    rows = {r["doc_id"]: r for r in personal_data_report(docs).collect()}
    assert rows[40]["spans"] == "email:9:24,phone:28:43,ip:49:57,card:64:83"
    assert rows[1]["spans"] == "" and len(rows) == len({r["doc_id"] for r in docs.collect()})
    clean = redact(docs).where("doc_id = 40").first()
    assert clean["text"] == "Write to [EMAIL] or [PHONE] from [IP], card [CARD]." and clean["n_chars"] == len(clean["text"])


def test_local_numbers_and_hidden_addresses_are_found(spark):
    # All numbers and addresses are made up for the test.
    local = [(i, f"or (202) 555-{1000 + i} today, ann{i} (at) example.com, order 20255{10000 + i} of 2024-01-15 10:30") for i in range(60)]
    marked = [(100 + i, f"or +1 (202) 555-{2000 + i} today, bob{i}@example.com from 10.0.0.{i}") for i in range(5)]
    for rows in (local + marked, local[:1]):
        clean = {r["doc_id"]: r["text"] for r in redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        for i, text in rows:
            order = text[text.find("order") :]
            assert clean[i] == (f"or [PHONE] today, [EMAIL], {order}" if i < 100 else "or [PHONE] today, [EMAIL] from [IP]")


def test_line_rules_keep_prose_and_drop_menus(spark, docs):
    menu = "\n".join(f"Home {i} | About {i} | News {i} | Contact {i}" for i in range(9))
    rows = spark.createDataFrame([(1, "It was a fine day. " + " ".join(prose(9, 30)) + "."), (2, menu), (3, "a\na\n#b")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in clean_lines(rows).collect()}
    assert (got[1]["kept"], got[2]["kept"], got[2]["base_failed"], got[3]["base_failed"]) == (True, False, False, True)
    assert (got[3]["n_dup_lines"], got[3]["n_symbols"], got[3]["word_chars"]) == (1, 1, 4)
    repeated = {r["doc_id"]: r["n_repeat_words"] for r in clean_lines(docs).collect()}
    assert repeated[30] == 2400 and repeated[20] == 0 and repeated[1] == 0


def test_long_lines_are_judged_by_their_share_of_odd_text(spark):
    french = (
        "« Oui », dit-elle, « non », dit-il, puis « peut-être » : le village dormait encore sous la neige et personne ne "
        "voulait sortir. Il faut activer JavaScript, disait la machine, puis lire la privacy policy avant de partir."
    )
    german = (
        "»Ja«, sagte sie, »nein«, sagte er, und ›vielleicht‹ dachte das Kind, während draußen der Schnee auf die Dächer "
        "fiel. Wer click here liest, soll halt!! warte!! komm!! rufen, meinte der Vater, bevor alle schlafen gingen."
    )
    furniture = "Home > News > Sport\nAccept cookies to go on\n© Example Ltd. All rights reserved.\nGo!! Buy!! Now!! Here it is"
    rows = spark.createDataFrame([(1, french), (2, german), (3, furniture)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in clean_lines(rows).collect()}
    assert [got[i]["clean_text"] for i in (1, 2, 3)] == [french, german, ""]
    assert [got[i]["kept"] for i in (1, 2, 3)] == [True, True, False]


def test_license_notices_and_quality_scores(docs):
    notices = scan_licenses(docs).collect()
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in notices] == [(41, 0, "mit")]
    scores = {r["doc_id"]: r for r in score_quality(docs).collect()}
    assert not scores[1]["kept"] and all(0 <= r["score"] <= 1 for r in scores.values())


def test_quality_sample_is_bounded_whatever_the_copies(spark):
    rows = [(None,)] * 3000 + [("",)] * 500 + [("the same text",)] * 2000 + [(f"text {i}",) for i in range(999)]
    docs = spark.createDataFrame(rows, "text string")
    copies = {r["text"]: r["copies"] for r in sample_texts(docs).collect()}
    assert len(copies) == 1000 and copies["the same text"] == 2000
    assert 50 <= sample_texts(docs, 100).count() <= 150


def test_empty_table_and_clashing_columns(spark, docs, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clashing = docs.selectExpr("*", "1 as score", "'x' as row_key", "2 as exact", "3 as kept")
    for table in (docs.limit(0), clashing):
        for query in (near_duplicate_groups, personal_data_report, scan_licenses, token_length_report, score_quality, clean_lines):
            assert (query(table).count() == 0) == (table is not clashing)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, str(tmp_path)).columns == table.columns


def test_long_lists_of_matches_keep_their_places(spark):
    # Numbers and addresses are made up for the test.
    text = " ".join(f"{i} a{i}@example.com 10.0.{i % 256}.7 é" for i in range(3000))
    row = personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    want = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(r"(\S+@\S+)|(10\.0\.\d+\.7)", text) for kind in ("email" if m[1] else "ip",)]
    assert (row["n_email"], row["n_ip"]) == (3000, 3000) and row["spans"].split(",") == want
