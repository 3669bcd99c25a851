"""The right to change a table, held by one writer at a time across sessions and machines.

Parquet tables have no transactions, so two jobs that read the highest key of a table and then append after it can give one
key twice. A claim is a numbered file in a shared folder. The next number can be taken only when the last claim was released
or has expired, and only one writer can create a file. Claim files are a few bytes and are never deleted, so the folder also
tells who wrote when.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class ClaimLost(RuntimeError):
    """The claim expired while it was held, and another writer has taken the next one."""


class Claim:
    """A claim that is held. Call ``check`` right before each change."""

    def __init__(self, folder: _Folder, number: int) -> None:
        self.number, self._folder = number, folder

    def check(self) -> None:
        """Raise ``ClaimLost`` when another writer has taken over."""
        if self._folder.last() != self.number:
            raise ClaimLost(f"claim {self.number} was taken over")


class _Folder:
    """The claim files of one folder, on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._jvm = spark._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._folder)

    def _path(self, kind: str, number: int):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, f"{kind}-{number:012d}")

    def last(self) -> int:
        """Number of the last claim; 0 when there was none."""
        names = [f.getPath().getName() for f in self._fs.listStatus(self._folder)]
        return max((int(n.removeprefix("claim-")) for n in names if n.startswith("claim-")), default=0)

    def take(self, number: int) -> bool:
        """Create the claim file; false when another writer was first."""
        path = self._path("claim", number)
        if self._fs.getUri().getScheme() == "file":  # Hadoop's local file system looks first and creates then
            return self._jvm.java.io.File(path.toUri().getPath()).createNewFile()
        try:
            self._fs.create(path, False).close()
        except Py4JJavaError:
            if self._fs.exists(path):
                return False
            raise
        return True

    def release(self, number: int) -> None:
        self._fs.create(self._path("released", number), True).close()

    def released(self, number: int) -> bool:
        return number == 0 or self._fs.exists(self._path("released", number))

    def renew(self, number: int) -> None:
        self._fs.setTimes(self._path("claim", number), int(time.time() * 1000), -1)

    def renewed(self, number: int) -> int:
        return self._fs.getFileStatus(self._path("claim", number)).getModificationTime()


@contextmanager
def claimed(spark: SparkSession, folder: str, expires: float = 120.0, poll: float = 0.5) -> Iterator[Claim]:
    """Wait for the claim on ``folder``, hold it for the length of the block, and release it.

    A holder renews its claim all the time. One that was not renewed for ``expires`` seconds, as measured by the clock of the one
    who waits, belongs to a writer that has stopped, and is passed over. The folder must be on a file system that creates
    a file for one caller only, as HDFS and local disks do.
    """
    files = _Folder(spark, folder)
    seen, since = None, time.monotonic()
    while True:
        last = files.last()
        free = files.released(last)
        if not free:
            state = last, files.renewed(last)
            if state != seen:
                seen, since = state, time.monotonic()
            free = time.monotonic() - since > expires
        if free and files.take(last + 1):
            break
        time.sleep(poll)
    number, done = last + 1, threading.Event()
    log.info("holding claim %d on %s", number, folder)

    def keep() -> None:
        while not done.wait(expires / 4):
            try:
                files.renew(number)
            except Py4JJavaError as e:  # the next try may work; if none does, the claim expires and check() tells
                log.warning("claim %d was not renewed: %s", number, e)

    keeper = threading.Thread(target=keep, daemon=True)
    keeper.start()
    try:
        yield Claim(files, number)
    finally:
        done.set()
        keeper.join()
        files.release(number)
