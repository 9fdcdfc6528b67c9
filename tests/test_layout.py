"""The library stands alone: it imports nothing outside its own package and Spark."""

import ast
from pathlib import Path

PACKAGE = Path(__file__).resolve().parents[1] / "patentlens"


def imported_modules(path: Path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_library_imports_only_itself_and_dependencies():
    allowed = {"patentlens", "pyspark", "pandas", "ahocorasick", "argparse", "collections", "csv", "importlib",
               "re", "tempfile", "uuid", "__future__"}
    for path in PACKAGE.rglob("*.py"):
        if "llm" in path.relative_to(PACKAGE).parts:  # the optional corpus operators need more
            continue
        for module in imported_modules(path):
            assert module.split(".")[0] in allowed, f"{path.name} imports {module}"
            assert not module.startswith("patentlens.llm"), f"{path.name} imports {module}"
