"""Generic DataFrame operators for keyed records, independent of any topic or job."""
