"""Pure Python reference implementation of the Merkle manifest, built level by level."""

import hashlib


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = (row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    """Return the root hash and an inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                {
                    "before": "".join(groups[group_index][:offset]),
                    "after": "".join(groups[group_index][offset + 1 :]),
                }
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def manifest_of(rows: list[dict], fan_out: int = 16) -> list[dict]:
    """Return the rows with their leaf hash, per-source subroot, root and inclusion proof added."""
    subtrees = []
    for source in sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    ):
        source_rows = [
            {**row, "leaf": hash_leaf(row)} for row in rows if row["source"] == source
        ]
        source_rows.sort(
            key=lambda row: (row["doc_id"] is not None, row["doc_id"], row["leaf"])
        )
        subtrees.append(
            (
                source_rows,
                *build_merkle_tree([row["leaf"] for row in source_rows], fan_out),
            )
        )
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fan_out
    )
    return [
        {**row, "subroot": subroot, "root": root, "proof": proof + subroot_proof}
        for (source_rows, subroot, proofs), subroot_proof in zip(
            subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(source_rows, proofs, strict=True)
    ]


def verify_row(manifest_entry: dict, revised_row: dict) -> dict:
    """Verify a revised row against its manifest entry by recomputing the root from the proof."""
    node = hash_leaf(revised_row)
    for step in manifest_entry["proof"]:
        node = digest(step["before"], node, step["after"])
    return {
        **{
            name: manifest_entry[name] for name in ("doc_id", "leaf", "subroot", "root")
        },
        "proof_sha256": digest(
            *(step["before"] + step["after"] for step in manifest_entry["proof"])
        ),
        "folded_root": node,
        "verified": node == manifest_entry["root"],
    }
