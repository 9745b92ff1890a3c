"""Defaults shared by the jobs.

The numbers are the collection and scoring limits of the workflow:
1,000 users per region, batches of 150 users, six batches per region, and two
timeline pages of 200 posts per user.
"""

from __future__ import annotations

import hashlib
import tempfile

QUOTA = 1000
BATCH_SIZE = 150
MAX_BATCHES = 6
PAGE_SIZE = 200
PAGES = 2
LITERAL_DENOMINATOR = 1000
SOURCE_ID = "feed-client"

# The five trait names of a score tree and the 0-based position of the facet
# taken under each, in the order the profile lists them.
FACET_POSITIONS = {
    "Openness": 3,
    "Conscientiousness": 2,
    "Extraversion": 5,
    "Agreeableness": 1,
    "Neuroticism": 4,
}
TRAIT_ORDER = list(FACET_POSITIONS)

# Above this many boxes the point-in-box join switches from a broadcast
# nested-loop join to an equi-join on grid cells.
MAX_BROADCAST_BOXES = 5000
# Largest lookup table (rows) that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000

OUTPUT_DIR_CONF = "spark.placetraits.output.dir"


def shared_dir(spark) -> str:
    """Folder on shared storage for written tables and checkpoints.

    Uses the session setting ``spark.placetraits.output.dir`` when present,
    else the cluster's checkpoint directory (``spark.checkpoint.dir``).
    """
    out = spark.conf.get(OUTPUT_DIR_CONF, None)
    if out:
        return out.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop) has no shared storage to
        # name, so it gets a fresh folder of its own.
        ckpt = tempfile.mkdtemp(prefix="placetraits-")
        spark.sparkContext.setCheckpointDir(ckpt)
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or "
            f"{OUTPUT_DIR_CONF}) to a folder every executor can reach"
        )
    return ckpt.rstrip("/")


def job_dir(spark, tables_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder.

    The package version is part of the path, so checkpoints and stored state
    written by another version are never resumed.
    """
    from . import __version__

    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/placetraits/v{__version__}/{key}/{job}"
