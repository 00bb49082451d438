"""Row-by-row reference implementation of tree scoring, used to verify the Spark scorers."""

import numpy as np

from logweir.detection.tree import Node, Tree


def extract_tree_features(event: dict) -> dict:
    """Return a request's features, rounded to float32 precision."""

    def encode_prefix(text):
        return None if text is None else int.from_bytes(text.encode()[:3])

    raw_features = {
        "ts_ms": event["ts_ms"],
        "method_code": encode_prefix(event["http_method"]),
        "http_code": event["http_code"],
        "agent_code": encode_prefix(event["user_agent"]),
    }
    return {
        name: None if value is None else float(np.float32(value))
        for name, value in raw_features.items()
    }


def get_decision_path(tree: Tree, event: dict) -> list[Node]:
    """Return a request's root-to-leaf path, or an empty list if a feature needed along the path is null."""
    features = extract_tree_features(event)
    path = [tree.root]
    while children := tree.children(path[-1]):
        for child in children:
            if child.feature != "always" and features[child.feature] is None:
                return []
            if child.feature == "always" or features[child.feature] <= child.threshold:
                path.append(child)
                break
    return path
