"""Batch jobs that modify stores. Each can be interrupted at any point and safely rerun."""
