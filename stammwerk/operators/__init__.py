"""Generic DataFrame operators that are independent of the ERP schema and robust to key skew."""
