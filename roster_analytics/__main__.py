"""Entry point for `python -m roster_analytics` and for `spark-submit`."""

from roster_analytics.cli import main

if __name__ == "__main__":
    main()
