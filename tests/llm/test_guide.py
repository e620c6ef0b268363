"""Check that the example in the shelfcast.llm README runs as written."""

import re
from pathlib import Path

import shelfcast.llm


def test_readme_example_writes_densely_packed_sequences(spark, chain_dir, tmp_path):
    readme = (
        Path(shelfcast.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    namespace = {"spark": spark, "data_dir": chain_dir, "out_dir": str(tmp_path)}
    exec(re.search("```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    lengths = [len(row.token_ids) // 4 for row in namespace["shards"].collect()]
    assert max(lengths) == 1024 and sum(lengths) > 0.95 * 1024 * len(lengths)
