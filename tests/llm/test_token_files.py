"""Token files: exact round trip through the tokenizers library."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.token_files import SequenceReader, WordwiseEncoder, encoded, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)
ENCODER = WordwiseEncoder(TOKENIZER)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(" \n\t\r\x1c\x85\xa0　ab'sé1!.<|\U0001f600"), max_size=30))
def test_wordwise_ids_equal_whole_text_ids(text):
    for t in (text, text + " <|endoftext|> " + text):
        assert ENCODER.encode(t).tolist() == TOKENIZER.encode(t, add_special_tokens=False).ids


def test_round_trip(spark):
    texts = ["The cat sat.", None, "", "  two  spaces\n\n and é", "word " * 40000, "same", "same", "#"]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, "first of all", "y"), (15, "same", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(4)
    start, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in encoded(documents, PATH).orderBy("start").collect()] == want
    assert encoded(documents.limit(0), PATH).count() == 0


def test_sequences_and_masks(spark):
    documents = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string").coalesce(1)
    index = write_token_files(documents, PATH, length=4).orderBy("part", "at").collect()
    ids = [i for t in ("one two three", "four") for i in TOKENIZER.encode(t).ids + [2]]
    got, real = [], []
    for file in dict.fromkeys(r.file for r in index):
        reader = SequenceReader(file)
        for row in range(sum(b.num_rows for b in (reader.file.get_batch(i) for i in range(reader.file.num_record_batches)))):
            values, mask = reader.sequence(row)
            assert len(values) == len(mask) == 4
            got += [v for v, m in zip(values.tolist(), mask.to_pylist()) if m]
            real += mask.to_pylist()
        reader.close()
    assert got == ids and len(real) % 4 == 0
