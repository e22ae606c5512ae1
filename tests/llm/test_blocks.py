import pytest

from larder.llm.blocks import block_bytes_for
from larder.llm.tasks import BATCH_BYTES


@pytest.mark.parametrize("corpus_bytes", [1, 10**9, 300 * 10**9])
def test_block_size_equals_batch_size_for_typical_corpus(corpus_bytes):
    assert block_bytes_for(corpus_bytes) == BATCH_BYTES


@pytest.mark.parametrize("terabytes", [1, 10, 100])
def test_words_per_block_scale_with_block_count_for_large_corpus(terabytes):
    block_bytes = block_bytes_for(terabytes * 10**12)
    num_blocks = terabytes * 10**12 / block_bytes
    words_per_block = block_bytes / 6
    assert words_per_block > 7 * num_blocks
    assert block_bytes < 70 * 10**6
