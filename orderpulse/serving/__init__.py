"""The four serving tables and the queries behind the operations dashboard and the shop's pages."""
