"""Brute-force reference implementations and quality metrics for approximate and learned results."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from reelmill.sources.schemas import CHUNKS, FRAMES, CollectionSpec


def load(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def load_valid_vectors(
    folder: str, table_name: str, size: int, column: str = "vector"
) -> list[dict]:
    """Load rows with a valid vector, adding the L2-normalized vector as `unit`."""
    rows = (
        pq.read_table(f"{folder}/{table_name}.parquet").to_pandas().to_dict("records")
    )
    correct_size_rows = (
        row for row in rows if row[column] is not None and len(row[column]) == size
    )
    valid_rows = (
        row
        for row in correct_size_rows
        if np.isfinite(row[column]).all() and row[column].any()
    )
    return [row | {"unit": normalize(row[column].astype(float))} for row in valid_rows]


def points(folder: str, spec: CollectionSpec) -> dict[str, np.ndarray]:
    return {
        row["id"]: row["unit"]
        for row in load_valid_vectors(folder, spec.name, spec.size)
    }


def requests(folder: str, spec: CollectionSpec) -> dict[int, np.ndarray]:
    rows = load_valid_vectors(folder, "search_requests", spec.size, spec.request_column)
    return {row["request_id"]: row["unit"] for row in rows}


def group_vectors_by_video(
    folder: str, spec: CollectionSpec
) -> dict[str, list[np.ndarray]]:
    groups = defaultdict(list)
    for row in load_valid_vectors(folder, spec.name, spec.size):
        groups[row["video_id"]].append(row["unit"])
    return groups


def directions(groups: dict[str, list[np.ndarray]]) -> dict[str, np.ndarray]:
    sums = {key: np.sum(vectors, axis=0) for key, vectors in groups.items()}
    return {key: normalize(total) for key, total in sums.items() if total.any()}


def compute_video_frame_centroids(folder: str) -> dict[str, np.ndarray]:
    return directions(group_vectors_by_video(folder, FRAMES))


def compute_channel_text_centroids(folder: str) -> dict[str, np.ndarray]:
    channel_ids = {row["id"] for row in load(folder, "channels")}
    channel_by_video = {
        row["video_id"]: row["channel_id"] for row in load(folder, "video_metadata")
    }
    groups = defaultdict(list)
    for video_id, vectors in group_vectors_by_video(folder, CHUNKS).items():
        if channel_by_video.get(video_id) in channel_ids:
            groups[channel_by_video[video_id]] += vectors
    return directions(groups)


def compute_recall(
    hits: list[tuple], queries: dict, candidates: dict, count: int
) -> float:
    """Validate (query, rank, candidate, score) rows and return recall@`count` vs. exact search."""
    index_by_id = {candidate_id: n for n, candidate_id in enumerate(candidates)}
    matrix = np.array(list(candidates.values()))
    hits_by_query = defaultdict(list)
    for query_id, *hit in sorted(hits):
        hits_by_query[query_id].append(hit)
    k = min(count, len(candidates) - (queries is candidates))
    assert set(hits_by_query) == (set(queries) if k > 0 else set())
    true_positives = 0
    for query_id, query_hits in hits_by_query.items():
        scores = matrix @ queries[query_id]
        if queries is candidates:
            scores[index_by_id[query_id]] = -np.inf
        assert [rank for rank, _, _ in query_hits] == list(range(1, k + 1))
        assert len({hit_id for _, hit_id, _ in query_hits}) == k
        assert query_hits == sorted(query_hits, key=lambda hit: (-hit[2], hit[1]))
        assert all(
            abs(score - scores[index_by_id[hit_id]]) < 1e-6
            for _, hit_id, score in query_hits
        )
        threshold = np.partition(scores, -k)[-k] - 1e-5
        true_positives += sum(score >= threshold for _, _, score in query_hits)
    return true_positives / len(hits) if hits else 1.0


def close_pairs(
    vectors: dict[str, np.ndarray], least: float
) -> dict[tuple[str, str], float]:
    ids = sorted(vectors)
    matrix = np.array([vectors[vector_id] for vector_id in ids])
    pairs = {}
    for i, vector_id in enumerate(ids):
        scores = matrix[:i] @ matrix[i]
        pairs.update(
            {(ids[j], vector_id): scores[j] for j in np.flatnonzero(scores >= least)}
        )
    return pairs


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def extract_mention_edges(folder: str) -> set[tuple[str, str]]:
    channels = load(folder, "channels")
    ids_by_handle = defaultdict(list)
    for channel in channels:
        ids_by_handle[(channel["custom_url"] or "").lower()].append(channel["id"])
    channel_ids = {channel["id"] for channel in channels}
    return {
        (video["channel_id"], target)
        for video in load(folder, "video_metadata")
        for mention in re.findall(r"@[A-Za-z0-9_-]+", video["description"] or "")
        for target in ids_by_handle[mention.lower()]
        if video["channel_id"] in channel_ids and video["channel_id"] != target
    }


def page_rank(nodes: list, edges: set[tuple]) -> dict:
    out_degrees = Counter(source for source, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(250):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_degrees[node]
        )
        next_ranks = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in edges:
            next_ranks[target] += 0.85 * ranks[source] / out_degrees[source]
        ranks = next_ranks
    return ranks


def clean_tags(video: dict) -> set[str]:
    return {tag.strip(" ").lower() for tag in video["tags"] or [] if tag} - {""}
