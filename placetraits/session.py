"""Making the package importable where Python functions run.

Pandas functions (streaming state, model scoring) execute in Python workers
on the executors, which import this package by name.  When it is not
installed there, the driver ships a zip of it with ``addPyFile`` once per
application.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

_SHIPPED: set[str] = set()


def ship_package(spark) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="placetraits-py-"), "placetraits.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(app)
