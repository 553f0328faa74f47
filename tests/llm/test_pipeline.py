"""Test that every stage's filtering and redaction is reflected in the token IDs. All test data is synthetic."""

import corpus_pipeline
from tapeline.llm import corpus, queries
from tapeline.llm.byte_bpe import ByteBpe
from tests.compare import collect_sorted_tuples
from tests.llm.texts import generate_prose, write_corpus


def test_only_clean_and_redacted_texts_are_encoded(spark, tmp_path):
    clean = [generate_prose(seed, 120) for seed in range(60)]
    benchmark_item = generate_prose(900, 30)
    low_quality = [
        generate_prose(seed, 120).upper().replace(" ", "!! ")
        for seed in range(100, 130)
    ] + [None, ""] * 5
    pii_text = f"{generate_prose(901, 120)} jo@mail.example"
    injected = [
        pii_text,
        clean[0],
        f"{clean[1]} ba",
        f"{generate_prose(902, 120)} {benchmark_item}",
        f"{pii_text} ba",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        [*clean, *low_quality, *injected],
        [1] * len(clean) + [0] * len(low_quality),
        [benchmark_item],
    )

    encoded_df = corpus_pipeline.run_pipeline(spark, corpus_dir)
    bpe = ByteBpe(spark, corpus.read_tokenizer_file(queries.BYTE_BPE_RANKS_FILE))
    decoded_df = encoded_df.select("doc_id", bpe.decode().cast("string"))
    assert collect_sorted_tuples(decoded_df) == [
        *enumerate(clean),
        (100, f"{generate_prose(901, 120)} [EMAIL]"),
    ]


def test_empty_corpus_preserves_schema_until_last_stage(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [], [], [])
    docs = corpus.read(spark, corpus_dir, "documents")
    results = [stage(spark, docs, corpus_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    assert [result.collect() for result in results] == [[]] * 5
