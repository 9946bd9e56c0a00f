"""Entry point for ``python -m hemline``. See ``hemline.cli``."""

from hemline.cli import main

if __name__ == "__main__":
    main()
