"""Every module imports in a fresh interpreter, before any Spark session exists."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_all_modules_import_without_a_session():
    code = (
        "import importlib, pkgutil, sys, driftline\n"
        "mods = [m.name for m in pkgutil.walk_packages(driftline.__path__, 'driftline.')]\n"
        "[importlib.import_module(m) for m in mods]\n"
        "assert '_checks' not in sys.modules and '__spark_entry__' not in sys.modules\n"
        "print(len(mods))\n"
    )
    out = subprocess.run([sys.executable, "-c", code], cwd=REPO, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert int(out.stdout.strip().splitlines()[-1]) > 30
