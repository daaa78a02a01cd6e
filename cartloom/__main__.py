from cartloom.cli import main

raise SystemExit(main())
