from panelwright.cli import main

main()
