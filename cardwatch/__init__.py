"""cardwatch: a Spark-native bank card-fraud warehouse.

Ingests dated feed files (transactions, terminals, passport blacklist) and
daily extracts of the bank's client, account and card tables, keeps type 2
history dimensions and append-only fact tables, and reports fraud by four
rules: blocked or expired passports, invalid contracts, one person in two
cities within an hour, and amount guessing.
"""

__version__ = "0.1.0"
