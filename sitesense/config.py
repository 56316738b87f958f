"""Settings shared by every job: table names, size bounds and the working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Tables that describe the platform and do not grow with the traffic.
FIXED_TABLES = ("tenants", "rooms", "room_aliases")

# Largest number of rows a lookup side may have to be broadcast. Lookup sides are
# narrow (a few short columns), so this keeps a broadcast well under 100 MB.
BROADCAST_MAX_ROWS = 1_000_000

# Number of salt buckets used when a lookup side is too large to broadcast and
# the probe side may hold very hot keys.
JOIN_SALT_BUCKETS = 32

# Width of the time buckets that bound every per-person and per-room ordered
# computation: one task never sorts more than one bucket of one key.
ORDER_BUCKET_SECONDS = 3600

# Most rows one key may have in one ordering bucket; busier data gets narrower buckets.
ORDER_BUCKET_MAX_ROWS = 2_000_000

# Store prefixes.
BATCH_STORE_PREFIX = "batch_"
STREAM_STORE_PREFIX = "stream_"


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC wall clocks; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per context.

    The archive is built in a folder of the driver's own and handed to the
    context, which serves it to the executors; the shared work root may be a
    store that only Spark can write to.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.realpath(tempfile.mkdtemp(prefix="sitesense-package-"))
    target = os.path.join(folder, f"sitesense-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


# Scratch folders of local sessions without a shared one, by application.
_SCRATCH: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for stores, checkpoints and result tables.

    Taken from ``spark.checkpoint.dir``, which a cluster points at shared
    storage. Only a local session without that setting gets a fresh scratch
    folder of its own.
    """
    app = spark.sparkContext.applicationId
    root = spark.conf.get("spark.checkpoint.dir", None) or _SCRATCH.get(app)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = _SCRATCH[app] = tempfile.mkdtemp(prefix="sitesense-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
