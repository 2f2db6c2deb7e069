"""Entry point for ``python -m tapeloom`` and for spark-submit."""

from tapeloom.cli import main

if __name__ == "__main__":
    main()
