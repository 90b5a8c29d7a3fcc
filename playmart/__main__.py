from playmart.cli import main

raise SystemExit(main())
