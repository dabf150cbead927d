"""Readers for landed input data, and storage for the ledger and job outputs on a shared file system."""
