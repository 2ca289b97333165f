"""The index of repeated lines grows with the documents that come in."""

from tabprobe.llm.line_dedup import add_documents, build_index, delete_documents, drop_repeated_lines


def test_an_index_takes_many_more_lines_than_it_began_with(make_docs):
    lines = [f"a line that three documents share, number {i}" for i in range(1500)]
    index = build_index(make_docs({1: "one lone line of some length", 2: None}))
    copies = make_docs({i: "\n".join(lines) for i in (10, 11, 12)})
    grown = add_documents(index, copies)
    dropped = {row["doc_id"]: row["n_dropped"] for row in drop_repeated_lines(copies, grown).collect()}
    assert dropped == {10: 1500, 11: 1500, 12: 0}
    fewer = delete_documents(grown, make_docs({12: ""}))
    assert {row["n_dropped"] for row in drop_repeated_lines(copies.where("doc_id < 12"), fewer).collect()} == {0}
