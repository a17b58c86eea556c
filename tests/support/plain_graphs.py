"""Brute-force reference implementations for edit distance and connected components."""


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
