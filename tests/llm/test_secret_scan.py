import hashlib
import random
import re

from snaplake.llm import queries
from snaplake.llm.trigrams import TrigramIndex, build_trigram_query
from tests.llm.corpus import write_corpus, assert_passed_through, with_clashing_columns

# All credentials in this file are synthetic test data.
BASE_CASES = [
    '😀 é token = "' + "0123456789abcdef" * 2 + '" and PassWord:hunter2hunter2',
    "secret=short, token=token=abcdefgh, API_KEY':  'abc.def-ghi', apikey = 12345678",
    "AKIA" + "X" * 11 + " AKIA" + "Y" * 12 + " akia" + "Z" * 16,
    "a" * 31 + " " + "b" * 32 + "G" + "c" * 70,
    "toKen=abcdefghij ſecret=abcdefghij",
]
FORMAT_CASES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "web_token": "eyJ" + "h" * 10 + ".eyJ" + "p" * 10 + "." + "s" * 10,
    "bearer": "Authorization: Bearer " + "t" * 24,
    "url_password": "postgres://user:madeup@db.example/app",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "stripe_key": "sk_live_" + "X" * 24,
    "google_key": "AIza" + "X" * 35,
}


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def candidates(pattern, texts):
    query = build_trigram_query(re.compile(pattern, re.ASCII))
    return set(
        TrigramIndex(texts, TrigramIndex.vocabulary_of([query]))
        .candidates(query)
        .tolist()
    )


def random_pattern(rng, depth):
    if not depth:
        return rng.choice(
            [
                "a",
                "ab",
                "abé",
                "Bab",
                "baa",
                "[ab]",
                "[^a]",
                "[a-c]",
                ".",
                r"\b",
                "(?=a)",
                "(?!ba)",
            ]
        )
    left = random_pattern(rng, depth - 1)
    right = random_pattern(rng, depth - 1)
    quantifier = rng.choice(["?", "{0,3}", "{1,4}", "{2}", "{2,3}", "{4}"])
    return rng.choice(
        [
            left + right,
            left + right,
            f"({left}|{right})",
            f"(?:{left}){quantifier}{right}",
            f"(?i:{left})",
        ]
    )


def test_trigram_index_has_no_false_negatives():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabbbBé ", k=rng.randint(0, 25))) for _ in range(300)
    ]
    n_selective_patterns = 0
    for pattern in (random_pattern(rng, 3) for _ in range(200)):
        candidate_ids = candidates(pattern, texts)
        assert candidate_ids >= {
            i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        }, pattern
        n_selective_patterns += len(candidate_ids) < len(texts)
    assert n_selective_patterns > 100


def test_posting_list_intersection_and_union():
    assert candidates(
        "(?i)(abcd|wxyz)=", ["abc", "ABCD=", "cd= abc bcd", "xyz=", "wxyz=", "", "d="]
    ) == {1, 2, 4}
