import random
import re
from collections import Counter, defaultdict
from itertools import islice, product
from string import ascii_lowercase

import pytest
from xxhash import xxh64_digest

from fleetpulse.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    remove_boilerplate,
)
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

NAMES = "ada ben cleo dan eva finn".split()


def clean_texts(spark, texts, **options):
    result_df = drop_recurring_lines(documents(spark, texts), **options)
    return [
        text for _, text in sorted(rows(result_df.select("document.doc_id", "text")))
    ]


def reference_clean_texts(texts, rules):
    """Drop recurring lines in pure Python, assuming no variable fields (such as numbers) need masking."""
    leaves = defaultdict(dict)
    templates = defaultdict(set)
    for tokens in {tuple(line.split()) for text in texts for line in text.split("\n")}:
        leaves[len(tokens), tokens[: rules.depth]][tokens] = list(enumerate(tokens))
        templates[tokens].add(tokens)
    groups = list(leaves.items())
    for group_key, members in groups:
        votes, signatures, subgroups = Counter(), Counter(), defaultdict(dict)
        for tokens, features in members.items():
            for feature in features:
                votes[feature] += 1
                signatures[feature] ^= int.from_bytes(
                    xxh64_digest(" ".join(tokens).encode(), seed=42), signed=True
                )
        for tokens, features in members.items():
            min_matches = max(rules.depth + 1, rules.similarity * len(tokens))
            features = sorted(
                (f for f in features if votes[f] >= rules.min_votes),
                key=lambda f: (votes[f], signatures[f]),
            )
            if (
                sum(2 * votes[feature] > len(members) for feature in features)
                >= min_matches
            ):
                templates[tokens].add(group_key)
                continue
            for i, feature in enumerate(features):
                if len(features) - i >= min_matches:
                    subgroups[group_key, signatures[feature]].setdefault(
                        tokens, features[i:]
                    )
        groups += subgroups.items()
    lines_by_doc = [
        [(line, templates[tuple(line.split())]) for line in text.split("\n")]
        for text in texts
    ]
    doc_freq = Counter(
        key
        for doc_lines in lines_by_doc
        for key in {key for _, keys in doc_lines for key in keys}
    )
    cleaned_docs, seen = [[] for _ in texts], set()
    for doc_lines, cleaned_lines in zip(lines_by_doc, cleaned_docs):
        for line, keys in doc_lines:
            is_duplicate = line in seen and doc_freq[tuple(line.split())] > 1
            if max(map(doc_freq.get, keys)) < rules.min_documents and not is_duplicate:
                cleaned_lines.append(line)
            seen.add(line)
    return ["\n".join(doc_lines) for doc_lines in cleaned_docs]


def generate_distinct_words():
    return map("".join, product(ascii_lowercase, repeat=4))


def test_drops_templates_with_variable_fields_and_keeps_prose(spark):
    rng = random.Random(1)
    bodies = [
        f"It was {name}.\n{generate_prose(rng, 30)}\n\n{n} {n + 1} {n + 2}"
        for n, name in enumerate(NAMES)
    ]
    texts = [
        f"Posted by {name} in the forum\n{body}\nPage  {n} of 9\r\nMail {name}@example.com\nPosted by us on day {name}"
        for n, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    assert clean_texts(spark, texts) == bodies


@pytest.mark.parametrize("count", [6, 40])
def test_drops_equally_frequent_templates_sharing_a_leaf_and_field_values(spark, count):
    words = generate_distinct_words()
    suffixes = [" ".join(islice(words, 3)) for _ in range(count)]
    texts = [f"Posted by {name} {suffix}" for suffix in suffixes for name in NAMES]
    assert clean_texts(spark, texts) == [""] * len(texts)
    assert [
        text for text in clean_texts(spark, texts, keep_first=True) if text
    ] == texts[:: len(NAMES)]


def test_drops_templates_in_leaf_dominated_by_unrelated_lines(spark):
    words = generate_distinct_words()
    unrelated = [f"Posted by {' '.join(islice(words, 4))}" for _ in range(4500)]
    posts = [f"Posted by {name} in the forum" for name in islice(words, 1000)]
    posts += [f"Posted by {name} on our wiki" for name in islice(words, 5)]
    assert clean_texts(spark, unrelated + posts) == unrelated + [""] * len(posts)


@pytest.mark.parametrize("keep_first", [False, True])
def test_keeps_infrequent_duplicate_lines_in_first_document_only(spark, keep_first):
    rng, texts, expected = random.Random(3), [], []
    for copies, length in product((2, 3, 4), (2, 8, 60)):
        shared_line, bodies = generate_prose(rng, length), [
            generate_prose(rng, 20) for _ in range(copies)
        ]
        texts += [f"{body}\n{shared_line}" for body in bodies]
        expected += [f"{bodies[0]}\n{shared_line}", *bodies[1:]]
    similar_lines = [
        "It cost 5 euros",
        "It cost 6 euros",
        *(f"Posted by {name} in the forum" for name in NAMES[:3]),
    ]
    texts += [*similar_lines, similar_lines[1], similar_lines[4]]
    assert clean_texts(spark, texts, keep_first=keep_first) == [
        *expected,
        *similar_lines,
        "",
        "",
    ]


def test_matches_reference_implementation_on_random_lines(spark):
    rng = random.Random(2)
    rules = TemplateRules(depth=1, min_documents=3)

    def generate_line():
        suffix_tokens = rng.choices(
            "abcdefg", [12, 6, 3, 1, 1, 1, 1], k=rng.randint(0, 6)
        )
        return " ".join([rng.choice("stuvwxyz"), *suffix_tokens])

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(120)]
    expected = reference_clean_texts(texts, rules)
    assert 0.2 < sum(map(len, expected)) / sum(map(len, texts)) < 0.9
    assert clean_texts(spark, texts, rules=rules) == expected


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(["Menu", "only here"] * 40_000)
    records = [
        *EDGE_CASE_TEXTS,
        *[" \n\t"] * 5,
        *["Menu"] * 3,
        long_text,
        {"doc_id": None, "text": "Menu\nrest"},
    ]
    records += [{"doc_id": 99, "text": "one document"}] * 6 + [
        {"doc_id": 99, "text": "other text\nMenu"}
    ]
    result_df = drop_recurring_lines(documents(spark, records)).selectExpr(
        "text", "n_lines", "size(dropped_lines)"
    )
    expected = [
        (text, len(text.split("\n")) if text else 0, 0) for text in records[:13]
    ] + [("", 1, 1)] * 3
    expected += [
        ("\n".join(["only here"] * 40_000), 80_000, 40_000),
        ("rest", 2, 1),
        ("other text", 2, 1),
    ]
    assert_same_rows(rows(result_df), expected + [("one document", 1, 0)] * 6)
    assert clean_texts(spark, []) == []


def test_keeps_one_copy_of_duplicated_document_and_preserves_schema(spark):
    docs = documents(
        spark, [*["Same text\ntwice over"] * 5, "twice over\nand more", None]
    )
    docs = docs.selectExpr("*", "7L as n_chars")
    cleaned_df = remove_boilerplate(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [
        (0, "Same text\ntwice over", 7, "extra"),
        (5, "and more", 8, "extra"),
        (6, None, 7, "extra"),
    ]
    assert (
        sorted(rows(cleaned_df.select("doc_id", "text", "n_chars", "key"))) == expected
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        cleaned_df._jdf.queryExecution().executedPlan().toString(),
    )
