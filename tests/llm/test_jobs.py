import re
from collections import defaultdict
from hashlib import sha256

import pytest
import tiktoken

from basketry.llm import byte_bpe, jobs
from basketry.llm.tables import read_documents
from tests.llm import test_decontamination, test_lines, test_personal_data, test_repeats, test_secrets, test_simhash

JOBS = {
    jobs.benchmark_contamination: ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    jobs.repeated_passages: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    jobs.document_secrets: ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    jobs.document_personal_data: ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    jobs.token_round_trip: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    jobs.document_quality: ["doc_id", "held_out", "score", "predicted"],
    jobs.document_languages: ["doc_id", "held_out", "lang_pred", "score"],
    jobs.exact_copies: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    jobs.simhash_groups: ["doc_id", "fingerprint", "component_id"],
    jobs.shared_lines: ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    jobs.document_licences: ["doc_id", "licences", "sentences"],
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_complete_row_for_each_document(spark, small, job):
    rows = job(spark, small).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(rows))) and len(rows) == 200
    assert list(rows[0].asDict())[: len(JOBS[job])] == JOBS[job]
    assert all(value is not None for r in rows for value in r)


def digest(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def contamination(texts, benchmark):
    for doc, text in texts:
        n, hit, items = test_decontamination.expected(text, benchmark)
        yield doc, n, hit, len(items), digest(",".join(items)), hit > 0 and 20 * hit >= n


def repeated(texts, benchmark):
    for (doc, _), (kept, *numbers) in zip(texts, test_repeats.expected([(t or "").encode() for _, t in texts], 200)):
        yield doc, *numbers, digest(kept)


def base_spans(doc, kinds, found):
    """``found`` has the start, kind and end of each span."""
    joined = ",".join(f"{kind}:{start}:{end}" for start, kind, end in found if kind in kinds)
    return doc, *[sum(kind == k for _, k, _ in found) for kind in kinds], digest(joined)


def credentials(texts, benchmark):
    for doc, text in texts:
        yield base_spans(doc, ["assign", "access", "hex"], [(s, kind, e) for s, _, kind, e in test_secrets.expected(text)])


def personal(texts, benchmark):
    kinds = ["email", "ip", "card", "phone"]
    for doc, text in texts:
        yield base_spans(doc, kinds, [(s, kinds[k], e) for s, k, e in test_personal_data.expected(text or "")])


def tokens(texts, benchmark):
    told = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(), special_tokens={})
    for doc, text in texts:
        ids = told.encode_ordinary(text or "")
        yield doc, len(ids), digest(" ".join(map(str, ids))), digest(text or "")


def copies(texts, benchmark):
    groups = defaultdict(list)
    for doc, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    for text, same in groups.items():
        yield from ((doc, min(same), len(same), doc == min(same), digest(text)) for doc in same)


def near_copies(texts, benchmark):
    prints = [(doc, test_simhash.expected_print(text)) for doc, text in texts]
    label = test_simhash.groups(prints)
    yield from ((doc, f"{bits:016x}", label[doc]) for doc, bits in prints)


def lines(texts, benchmark):
    yield from ((doc, n, dropped, digest(kept)) for doc, kept, n, dropped in test_lines.expected(texts))


EXPECTED = {
    jobs.benchmark_contamination: contamination,
    jobs.repeated_passages: repeated,
    jobs.document_secrets: credentials,
    jobs.document_personal_data: personal,
    jobs.token_round_trip: tokens,
    jobs.exact_copies: copies,
    jobs.simhash_groups: near_copies,
    jobs.shared_lines: lines,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_values_match_plain_python(spark, small, job):
    texts = sorted(tuple(r) for r in read_documents(spark, small).select("doc_id", "text").collect())
    benchmark = [tuple(r) for r in read_documents(spark, small, "benchmark").select("item_id", "text").collect()]
    expected = sorted(EXPECTED[job](texts, benchmark))
    assert sorted(tuple(r)[: len(expected[0])] for r in job(spark, small).collect()) == expected
