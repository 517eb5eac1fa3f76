"""Tests for publishing small files on the local file system and through Hadoop ViewFs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmill.sources.files import Folder


@pytest.fixture(params=["file", "viewfs"])
def root(request, spark, tmp_path) -> Folder:
    if request.param == "file":
        return Folder(spark, str(tmp_path))
    mount_table = tmp_path.name.replace("_", "")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return Folder(spark, f"viewfs://{mount_table}/data")


def test_publish_does_not_overwrite_or_leave_temp_files(root, tmp_path):
    assert root.publish("new folder/1.json", "première")
    assert not root.publish("new folder/1.json", "second")
    assert root.read_text("new folder/1.json") == "première"
    assert not list(tmp_path.rglob("*draft*"))


def test_last_number_returns_latest_published_version(root):
    for version in range(1, 20):
        assert root.last_number("v{}") == version - 1
        root.publish(f"v{version}", "")


def test_exactly_one_concurrent_publish_succeeds_per_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    payloads = list("abcdefgh")
    with ThreadPoolExecutor(len(payloads)) as pool:
        for name in map(str, range(30)):
            succeeded = list(pool.map(folder.publish, [name] * len(payloads), payloads))
            assert succeeded == [
                payload == folder.read_text(name) for payload in payloads
            ]
