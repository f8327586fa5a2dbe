"""Formats against plain regular expressions; contexts find identifiers of new forms."""

import re

from cartwise.llm import personal_data


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = [("email", m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    out += [("card", m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d)]
    out += [("phone", m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(kind, *span) for kind, span in out]


# All addresses, numbers and keys are made up for the test.
TEXTS = [
    None, "", "a@b.c.@d.e x@@y.z a@b", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "4111-1111 1111 1111 +49 (0) 30 123456- +1",
    "é😀 a@b.cc +1 234 567 890", "x" * 50_000 + "@", "1" * 50_000, "a." * 3000 + "@b" + ".c" * 3000, "no data: none",
]
KEYS = [f'{word} api_key = "{k:040x}" end' for k, word in enumerate("one two three four five six seven eight".split(), 1 << 150)]
UNSEEN = 'then api_key = "Zx-9981-qq" and version: 2.0.1-beta'


def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, FOUND string")


def test_formats_equal_plain_expressions(spark):
    rows = personal_data.find(docs(spark, TEXTS * 2)).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        assert [tuple(s) for s in r.by_format] == plain(TEXTS[r.doc_id % len(TEXTS)] or "")


def test_contexts_of_known_keys_find_others(spark):
    texts = [*KEYS, UNSEEN, UNSEEN]
    rows = {r.doc_id: r.by_context for r in personal_data.find(docs(spark, texts)).collect()}
    for k in (8, 9):
        assert [(s.kind, UNSEEN[s.start : s.end]) for s in rows[k]] == [("secret", "Zx-9981-qq")]


def test_masking_leaves_nothing_to_find_and_clean_text_alone(spark):
    texts = [*TEXTS, *KEYS, UNSEEN, "Plain words, 12 of them: fine."]
    out = {r.doc_id: r for r in personal_data.mask(docs(spark, texts)).collect()}
    assert out[0].text is None and out[0].FOUND == "x"
    assert not any(plain(r.text or "") for r in out.values())
    assert out[len(texts) - 1].text == texts[-1]
    assert out[len(texts) - 2].text == 'then api_key = "[secret]" and version: 2.0.1-beta'
    assert out[5].text == "é😀 [email] [phone]"


def test_long_values_are_found_and_masked_whole(spark):
    # A made-up session token.
    token = "Zx9-" * 500
    texts = [*KEYS, f"api_key = {token} end"]
    assert personal_data.mask(docs(spark, texts)).where("doc_id = 8").first().text == "api_key = [secret] end"


def test_trust_passes_along_chains_of_patterns(spark):
    # Made-up keys. Both labels of a level stand before the values of their own and of the level above; only the first has known keys.
    levels = [[f"{(1 << 150) + k:040x}" for k in range(2000)], *([f"Q{level}-{k:04d}-zz" for k in range(n)] for level, n in enumerate((360, 60, 10, 0)))]
    rows = [(f"{name}{k}=", value) for k in range(4) for name in "ab" for value in levels[k] + levels[k + 1]]
    found = personal_data.trusted_patterns(spark.createDataFrame(rows, "pattern string, value string")).collect()
    assert sorted((r.pattern, r.kind) for r in found) == [(f"{name}{k}=", "secret") for name in "ab" for k in range(4)]


def test_known_keys_are_found_in_sentences(spark):
    # Made-up keys.
    keys = ["AKIA" + "0" * 16, "ghp_" + "a1B2" * 9]
    texts = [f"Note that my key is {key}." for key in keys]
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.by_context] for r in personal_data.find(docs(spark, texts)).collect()}
    assert rows == {k: [("secret", key)] for k, key in enumerate(keys)}
    assert {r.text for r in personal_data.mask(docs(spark, texts)).collect()} == {"Note that my key is [secret]."}


def test_checksums_and_commits_are_no_secrets(spark):
    # Made-up digests; the same form counts after the label of a key.
    digest = f"{(1 << 155) + 77:040x}"
    texts = [*KEYS, f"fixed in commit {digest} of May", *(f"{label}: {digest[k:32]}{'0' * k}" for k, label in enumerate(["md5", "SHA1", "git-commit"] * 3))]
    rows = personal_data.find(docs(spark, texts)).where("doc_id >= 8").collect()
    assert len(rows) == 10 and not any(r.by_context for r in rows)
    masked = {r.doc_id: r.text for r in personal_data.mask(docs(spark, texts)).collect()}
    assert [masked[k] for k in range(8, 18)] == texts[8:]
    assert all(masked[k].endswith('api_key = "[secret]" end') for k in range(8))


def test_added_spans_do_not_meet_those_by_format(spark):
    # Made-up addresses.
    texts = [f"e-mail: nina{k}@mail.example." for k in range(20)]
    for r in personal_data.find(docs(spark, texts)).collect():
        assert not r.by_context
        assert [texts[r.doc_id][s.start : s.end] for s in r.by_format] == [texts[r.doc_id][8:-1]]
    assert {r.text for r in personal_data.mask(docs(spark, texts)).collect()} == {"e-mail: [email]."}


def test_long_labels_and_passwords_without_digits(spark):
    # Made-up keys and a made-up password.
    label = "the_very_long_name_of_a_variable_that_holds_the_key_of_the_service"
    texts = [f"{label} = {k:040x}" for k in range(1 << 150, (1 << 150) + 12)] + [f"({label} = correct-horse-battery)."]
    found = personal_data.find(docs(spark, texts)).where("doc_id = 12").first()
    assert [texts[12][s.start : s.end] for s in found.by_context] == ["correct-horse-battery"]
    assert personal_data.mask(docs(spark, texts)).where("doc_id = 12").first().text == f"({label} = [secret])."


def test_empty_table(spark):
    assert personal_data.find(docs(spark, ["x"]).where("false")).count() == 0
