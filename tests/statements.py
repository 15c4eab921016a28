"""Small statement files written by the tests (invented card holders and merchants)."""

import os

from cardledger import schemas

HEADER = ";".join(schemas.STATEMENT_HEADERS)

MARCH = [
    "01/03/2025;ANA LIMA;1234;Supermercado;MERCADO SOL;Única;0;0;100.00",
    "01/03/2025;ANA LIMA;1234;Supermercado;MERCADO SOL;Única;0;0;100.00",
    "3/3/2025; ana lima ;77;Combustível;POSTO 7;1/3;0;0;50,25",
    "04/03/2025;RUI D'AVILA;9001;-;LOJA WEB;UNICA;10.00;5.7500;57.50",
    "05/03/2025;ANA LIMA;1234;Supermercado;MERCADO SOL;Única;0;0;-30.00",
    "31/02/2025;ANA LIMA;1234;Supermercado;MERCADO SOL;Única;0;0;10.00",
    "06/03/2025;ANA LIMA;1234;Supermercado;MERCADO SOL;Única;0;0;1.234,56",
]

MAY = [
    "04/05/2025;ANA LIMA;77;Combustível;POSTO 7;2/3;0;0;50,25",
    "05/05/2025;RUI D'AVILA;9001;;-;Única;0;0;-5.00",
    "06/05/2025;ANA LIMA;1234;NA;MERCADO SOL;1 de 3;0;0;0.00",
]


def write(folder, name, rows, header=HEADER, order=None):
    """Write one statement file; `order` lists the standard column positions in file order."""
    os.makedirs(folder, exist_ok=True)
    lines = [header]
    for row in rows:
        fields = row.split(";")
        lines.append(";".join(fields[i] for i in order) if order else row)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def write_golden(folder):
    write(folder, "Fatura_2025-03-20.csv", MARCH)
    write(folder, "Fatura_2025-05-20.csv", MAY)


def landed(spark, rows, name="Fatura_2025-03-20_1.csv"):
    """Landed lines of one file from `;`-separated rows, or of several from a dict of file name to rows."""
    files = rows if isinstance(rows, dict) else {name: rows}
    return spark.createDataFrame([(f, *r.split(";")) for f, rs in files.items() for r in rs], schemas.STATEMENT_LINE)
