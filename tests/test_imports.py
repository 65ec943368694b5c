"""The library imports on its own, without the entry file or any check helpers."""

import os
import subprocess
import sys

import weblens

CHECK = """
import importlib, pkgutil, sys
import weblens
names = [m.name for m in pkgutil.walk_packages(weblens.__path__, "weblens.")]
for name in names:
    importlib.import_module(name)
assert len(names) > 20, names
assert "__spark_entry__" not in sys.modules
assert not any(m == "_checks" or m.startswith("_checks.") for m in sys.modules)
"""


def test_every_module_imports_without_entry_or_checks():
    root = os.path.dirname(os.path.dirname(os.path.abspath(weblens.__file__)))
    done = subprocess.run([sys.executable, "-c", CHECK], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
