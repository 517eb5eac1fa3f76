"""Batch jobs that modify a corpus. Each can be interrupted at any point and safely rerun."""
