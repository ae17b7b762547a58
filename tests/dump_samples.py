"""A sample SQL dump and helpers for writing dumps as text files."""

from collections import defaultdict

from tests.support import query_duckdb

# Synthetic dump in a desktop export tool's format: camelCase columns, blank lines between tuples, child tables first.
CAMEL_CASE_DUMP = r"""/*!40101 SET NAMES utf8 */;
DROP TABLE IF EXISTS `payments`;
CREATE TABLE `payments` (
  `customerNumber` int(11) NOT NULL
) ENGINE=InnoDB DEFAULT CHARSET=latin1;
insert  into `orderdetails`(`orderNumber`,`productCode`,`quantityOrdered`,`priceEach`,`orderLineNumber`) values

(1,'T-1',3,'10.10',1),

(2,'T-1',1,'0.70',1);
insert  into `orders`(`orderNumber`,`orderDate`,`requiredDate`,`status`,`customerNumber`) values
(1,'2024-01-02','2024-01-09','Shipped',7),
(2,'2024-01-03','2024-01-09','Shipped',8);
insert  into `customers`(`customerNumber`,`customerName`,`addressLine1`,`country`) values
(7,'Tin Toys\'','1, Quay (back);','Norvia'),
(8,'Mill','2 Row','Norvia  ');
"""


def write_as_text_files(data_dir, folder):
    """Write a `dump_lines` table as one text file per dump."""
    lines_by_partition = defaultdict(list)
    for row in query_duckdb(data_dir, "FROM dump_lines ORDER BY line_no").to_pylist():
        lines_by_partition[
            f"source_id={row['source_id']}/dump_date={row['dump_date']}"
        ].append(row["line_bytes"] + b"\n")
    for partition, lines in lines_by_partition.items():
        (folder / partition).mkdir(parents=True)
        (folder / partition / "nightly dump.sql").write_bytes(b"".join(lines))
    return str(folder)


def write_single_dump(tmp_path, *lines):
    """Write lines to a single dump file, encoding surrogate escapes as invalid UTF-8 bytes."""
    path = tmp_path / "shop.sql"
    path.write_bytes("\n".join(lines).encode(errors="surrogateescape"))
    return str(path)
