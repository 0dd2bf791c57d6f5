"""CLI entry point. Run with `python -m tenantlens`, or pass this file to `spark-submit`."""

from tenantlens.cli import main

if __name__ == "__main__":
    main()
