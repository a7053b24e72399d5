"""Personal data spans against the plain patterns; all personal data here is made up for the test."""

import hashlib
import re

from marketlens.llm.personal_data import personal_data_report, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(spans)]


TEXTS = [
    None,
    "",
    "nothing here",
    "a@b.c@d.e a@b.c_d@e.f a@b.c.@x.y @a.b x@y x@y. é@b.de ü𝄞 me@x-y.org.",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0255 0000000000000000255.1.1.1 9.9.9",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111",
    "call +1 (988) 555-2485. or +44 20 7946 0958 x +1 2 +123456789012345678",
    "𝄞𝄞 +1 (988) 555-2485 a.b@c.de 10.0.0.1 " * 3,
    "9" * 30_000 + " " + "a" * 30_000 + " " + "1 " * 20_000 + "x@" + "y." * 20_000,
]


def test_base_spans_equal_the_plain_patterns(documents):
    rows = {r.doc_id: r for r in personal_data_report(documents(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        expected = plain_spans(text or "")
        assert rows[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), (text or "")[:80]
        assert set(expected) <= set(rows[i].spans.split(","))
        assert rows[i].n_email == sum(x.startswith("email") for x in expected)


def test_checksums_and_context_add_spans(documents):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "tel (988) 555-2485", "part 988 555 2485"]
    found = {(r.doc_id, r.kind) for r in personal_spans(documents(texts)).where("NOT base").collect()}
    assert found == {(0, "iban"), (2, "local_phone")}


def test_account_numbers_end_where_their_country_says(documents):
    plain, spaced = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"
    after = ["", " BIC COBADEFFXXX", " EUR 50", " 50", " 1234 5678", ", 7"]
    cases = [("é𝄞 ", number, rest) for number in (plain, spaced) for rest in after]
    cases += [("MT84 ABCD ", spaced, " GB"), ("", "NO93 8601 1117 947", " KID 12"), ("GB82 ", spaced, "")]
    rows = personal_spans(documents(["".join(c) for c in cases])).where("kind = 'iban'").collect()
    assert {(r.doc_id, r.start, r.end) for r in rows} == {(i, len(a), len(a + b)) for i, (a, b, _) in enumerate(cases)}
    assert personal_spans(documents([plain + "50", "X" + plain])).where("kind = 'iban'").count() == 0


def test_empty_table(documents):
    assert personal_data_report(documents([]).where("false")).count() == 0
