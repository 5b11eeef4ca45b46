"""The code that runs inside tasks must load on executors that lack this package."""

import subprocess
import sys

from pyspark import cloudpickle

from closebell.llm import (
    byte_bpe,
    quality_features,
    quality_model,
    range_coder,
    simhash,
    suffix_arrays,
    word_tokenizer,
)


def test_task_code_unpickles_without_the_package():
    shipped = [
        byte_bpe.Encoder,
        quality_features.describe,
        quality_model.FactorisationMachine,
        range_coder.decode_blocks,
        simhash.close_pairs,
        suffix_arrays.merge_runs,
        word_tokenizer.WordTokenizer,
    ]
    program = "import pickle, sys; sys.modules['closebell'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", program], input=cloudpickle.dumps(shipped), check=True
    )
