"""The corpus operators need the library, Spark and a few packages beside Python's own modules."""

import sys

from tests.test_layout import PACKAGE, imported_modules


def test_corpus_operators_import_their_dependencies():
    packages = {"patentlens", "pyspark", "pandas", "numpy", "pyarrow", "regex", "tokenizers", "xxhash", "zstandard"}
    for path in (PACKAGE / "llm").glob("*.py"):
        for module in imported_modules(path):
            assert module.split(".")[0] in packages | sys.stdlib_module_names, f"{path.name} imports {module}"
