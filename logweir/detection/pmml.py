"""Import and export trees as PMML, for interoperability with scikit-learn and JVM scorers.

Only models that a node table can represent are supported: a two-class ``TreeModel`` with ``lessOrEqual`` splits.
"""

import re
from xml.etree import ElementTree
from xml.etree.ElementTree import Element, SubElement

from logweir.detection.tree import ALWAYS, Node, Tree

# Maps feature names to PMML field names, which match the source JSON fields.
_FIELDS = {
    "ts_ms": "timestamp",
    "method_code": "method",
    "http_code": "httpCode",
    "agent_code": "userAgent",
}
_TARGET = "malicious"


def tree_from_pmml(document: str) -> Tree:
    """Parse a tree from a PMML document. Node ids start at 1 and are assigned in breadth-first order."""
    root = ElementTree.fromstring(document).find("{*}TreeModel/{*}Node")
    if root is None:
        raise ValueError("the document holds no TreeModel")
    queue, nodes = [(root, 0, 0)], []
    for node_id, (element, parent_id, child_order) in enumerate(queue, start=1):
        children = element.findall("{*}Node")
        queue.extend((child, node_id, order) for order, child in enumerate(children))
        counts = (0, 0) if children else _parse_label_counts(element)
        nodes.append(
            Node(node_id, parent_id, child_order, *_parse_predicate(element), *counts)
        )
    return Tree(nodes)


def tree_to_pmml(tree: Tree) -> str:
    document = Element("PMML", xmlns="http://www.dmg.org/PMML-4_3", version="4.3")
    SubElement(document, "Header")
    data_dictionary = SubElement(document, "DataDictionary")
    model = SubElement(
        document,
        "TreeModel",
        functionName="classification",
        missingValueStrategy="nullPrediction",
    )
    mining_schema = SubElement(model, "MiningSchema")
    transformations = SubElement(model, "LocalTransformations")

    target = SubElement(
        data_dictionary,
        "DataField",
        name=_TARGET,
        optype="categorical",
        dataType="integer",
    )
    target.extend(Element("Value", value=label) for label in "01")
    SubElement(mining_schema, "MiningField", name=_TARGET, usageType="target")
    for name in _FIELDS.values():
        # Inputs are 32-bit floats. Compare them as doubles to avoid rounding the thresholds as well.
        SubElement(
            data_dictionary,
            "DataField",
            name=name,
            optype="continuous",
            dataType="float",
        )
        SubElement(mining_schema, "MiningField", name=name)
        derived = SubElement(
            transformations,
            "DerivedField",
            name=f"double({name})",
            optype="continuous",
            dataType="double",
        )
        SubElement(derived, "FieldRef", field=name)

    elements = {tree.root.parent_id: model}
    for node in tree.nodes:
        element = elements[node.node_id] = SubElement(elements[node.parent_id], "Node")
        if node.feature == ALWAYS:
            SubElement(element, "True")
        else:
            field = f"double({_FIELDS[node.feature]})"
            SubElement(
                element,
                "SimplePredicate",
                field=field,
                operator="lessOrEqual",
                value=repr(node.threshold),
            )
        if not tree.children(node):
            element.attrib.update(
                score=str(int(node.count1 > node.count0)),
                recordCount=str(node.count0 + node.count1),
            )
            for label, count in enumerate((node.count0, node.count1)):
                SubElement(
                    element,
                    "ScoreDistribution",
                    value=str(label),
                    recordCount=str(count),
                )
    ElementTree.indent(document)
    return ElementTree.tostring(document, encoding="unicode")


def _parse_predicate(element: Element) -> tuple[str, float]:
    if element.find("{*}True") is not None:
        return ALWAYS, 0.0
    predicate = element.find("{*}SimplePredicate[@operator='lessOrEqual']")
    if predicate is None:
        raise ValueError("only the predicates True and lessOrEqual are supported")
    field = re.sub(r"^double\((.*)\)$", r"\1", predicate.get("field"))
    feature_by_field = {name: feature for feature, name in _FIELDS.items()}
    if field not in feature_by_field:
        raise ValueError(f"the model tests the unknown field {field!r}")
    return feature_by_field[field], float(predicate.get("value"))


def _parse_label_counts(leaf: Element) -> tuple[int, int]:
    counts = {
        entry.get("value"): float(entry.get("recordCount"))
        for entry in leaf.findall("{*}ScoreDistribution")
    }
    if not set(counts) <= {"0", "1"} or not all(
        count.is_integer() for count in counts.values()
    ):
        raise ValueError("leaves must hold whole counts of the classes 0 and 1")
    return int(counts.get("0", 0)), int(counts.get("1", 0))
