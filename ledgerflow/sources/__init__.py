"""Reading and writing statement exports, pages and ledgers."""
