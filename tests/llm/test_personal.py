"""Personal data in texts, against a plain search. All addresses and numbers here are made up for the test."""

import hashlib
import re

import pytest

from factorlake.llm import personal

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None,
    "",
    "nothing here",
    "write to ann.b@mail.example.org, or ann@home",
    "a@b.c@d.e x@y.z_q@r.s a@b..c %@-.-",
    "hosts 10.0.0.1, 8.8.8.8.8.8.8.8 and 1.2.3.999 or 0001.2.3.4, not 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 41111111111111111111111 and 4111  1111 1111 1111",
    "5500005555555559x and 0 0 0 0 0 0 0 0 0 0 0 0",
    "call +49 (30) 1234-5678. or +1 2 3, +1234567890123456 and +1 () 555",
    "\U0001f600 übrig: zoë.k@mail.example.org 4111111111111111",
    "call (555) 010-4477 or mail ann [at] home [dot] example [dot] org",
    "order 555 010 4477 of version 555.010.4477",
    "1" * 30000 + " " + "a" * 30000 + " " + "7 " * 20000 + "." * 30000 + "+1" + "." * 30000,
]
SCHEMA = "doc_id long, text string, kind string, start string, row string, score string"


def _digits(match):
    return [int(sign) for sign in match if sign.isdigit()]


def _luhn(digits):
    return sum(sum(divmod(digit * (1 + nth % 2), 10)) for nth, digit in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    spans = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for match in re.finditer(form, text or ""):
            digits = _digits(match[0])
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 12 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if right[kind]:
                spans.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return [span for _, _, span in sorted(spans)]


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("personal")
    rows = [(key, text, "a", "b", "c", "d") for key, text in enumerate(TEXTS)]
    spark.createDataFrame([*rows, rows[3], (None, TEXTS[3], *"abcd")], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return personal.personal_data_listing(spark, str(folder)).collect()


def test_strict_spans_equal_a_plain_search(listing):
    assert len(listing) == len(TEXTS) + 2
    for row in listing:
        want = _plain(TEXTS[3 if row.doc_id is None else row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(row.spans.split(",")) | {""}
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(one.startswith(kind) for one in want) for kind in FORMS]


def test_loose_forms_are_found_where_words_announce_them(listing):
    spans = {row.doc_id: row.spans for row in listing}
    text = TEXTS[10]
    phone, mail = text.index("(555)"), text.index("ann [at]")
    assert spans[10] == f"phone:{phone}:{phone + 14},email:{mail}:{len(text)}"
    assert spans[11] == ""


def test_reliable_labelers_gain_weight():
    # the third labeler contradicts the others at random
    counts = [("card", (1, 1, said, 1), 500) for said in (0, 1)] + [("card", (0, 0, said, 0), 500) for said in (0, 1)]
    chance = personal.weigh_votes(counts)
    assert min(chance["card", (1, 1, said, 1)] for said in (0, 1)) > 0.95
    assert max(chance["card", (0, 0, said, 0)] for said in (0, 1)) < 0.05


def test_an_empty_table_has_no_rows(spark):
    assert personal.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
